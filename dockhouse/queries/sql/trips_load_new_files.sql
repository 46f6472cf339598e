-- uses: good_trips_of_trip_lines, files_of_trip_lines
SELECT file_path, if(staging_time <= TIMESTAMP '2014-06-01', 1, 2)::BIGINT AS load_run,
    count(line_no) AS row_count, sum(tripduration)::BIGINT AS duration_sum
FROM files_of_trip_lines LEFT JOIN good_trips_of_trip_lines USING (file_path)
GROUP BY file_path, staging_time
