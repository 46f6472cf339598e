-- uses: trip_records_of_trip_lines, files_of_trip_lines
SELECT file_path, if(count(fault) = 0, 'loaded', 'failed') AS status, count(line) AS record_count,
    count(fault) AS bad_count, if(count(fault) = 0, count(line), 0) AS row_count
FROM files_of_trip_lines LEFT JOIN trip_records_of_trip_lines USING (file_path)
GROUP BY file_path
