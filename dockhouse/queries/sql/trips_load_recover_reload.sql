-- uses: good_trips_of_trip_lines, good_trips_of_feed_lines, feed_files
WITH arrived AS (
    SELECT tripduration, starttime, 1 AS wave FROM good_trips_of_trip_lines
    UNION ALL
    SELECT tripduration, starttime, if(staging_time <= TIMESTAMP '2014-06-01', 2, 3)
    FROM good_trips_of_feed_lines JOIN feed_files USING (file_path)
)
SELECT phase, count(wave) AS row_count, sum(tripduration)::BIGINT AS duration_sum, max(starttime) AS last_start
FROM (VALUES ('loaded', 1), ('deleted', 1), ('look_back', 1), ('restored', 1), ('reloaded', 2), ('piped', 3))
    phases (phase, last_wave)
LEFT JOIN arrived ON wave <= last_wave AND (phase = 'deleted' AND starttime > TIMESTAMP '2014-07-26') IS NOT TRUE
GROUP BY phase
