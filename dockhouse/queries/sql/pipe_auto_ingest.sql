-- uses: good_trips_of_feed_lines, feed_files
SELECT * EXCLUDE (line_no, staged_at) FROM good_trips_of_feed_lines
WHERE file_path IN (SELECT file_path FROM feed_files WHERE notice_time IS NOT NULL)
