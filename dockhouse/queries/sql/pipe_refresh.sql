-- uses: trip_records_of_feed_lines, feed_files
SELECT file_path, if(notice_time IS NULL, 'refresh', 'notice') AS loaded_by,
    count(line) - count(fault) AS row_count, count(fault) AS rejected_count
FROM feed_files LEFT JOIN trip_records_of_feed_lines USING (file_path) GROUP BY ALL
