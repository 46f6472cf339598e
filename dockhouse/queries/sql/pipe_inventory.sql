-- uses: good_trips_of_feed_lines, good_trips_of_trip_lines, feed_files, files_of_trip_lines
WITH files AS (
    SELECT 'feed' AS origin, if(notice_time IS NULL, 3, 1) AS loaded_in, count(line_no) AS trips
    FROM feed_files LEFT JOIN good_trips_of_feed_lines USING (file_path) GROUP BY file_path, notice_time
    UNION ALL
    SELECT 'backfill', 2, count(line_no)
    FROM files_of_trip_lines LEFT JOIN good_trips_of_trip_lines USING (file_path) GROUP BY file_path
)
SELECT phase, origin || '_pipe' AS pipe_name, origin || '_stage' AS stage_name, 'piped_trips' AS target_table,
    'CSV' AS file_format, count(*) FILTER (loaded_in <= step) AS loaded_files,
    count(*) FILTER (loaded_in > step) AS pending_files,
    coalesce(sum(trips) FILTER (loaded_in <= step), 0)::BIGINT AS row_count
FROM (VALUES ('streamed', 1, 'feed'), ('streamed', 1, 'backfill'), ('refreshed', 2, 'feed'), ('refreshed', 2, 'backfill'))
    phases (phase, step, origin)
LEFT JOIN files USING (origin)
GROUP BY phase, origin
