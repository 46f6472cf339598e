-- uses: good_trips_of_feed_lines, feed_files
SELECT file_path, staging_time AS staged_at,
    if(notice_time <= TIMESTAMP '2014-06-01', 'loaded', 'pending') AS status,
    count(line_no) FILTER (notice_time <= TIMESTAMP '2014-06-01') AS row_count
FROM feed_files LEFT JOIN good_trips_of_feed_lines USING (file_path)
WHERE staging_time <= TIMESTAMP '2014-06-01' GROUP BY file_path, staging_time, notice_time
