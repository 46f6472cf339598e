-- uses: good_trips_of_feed_lines
SELECT DISTINCT * EXCLUDE (file_path, line_no, staged_at) FROM good_trips_of_feed_lines
