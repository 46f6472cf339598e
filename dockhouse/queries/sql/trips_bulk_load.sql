-- uses: good_trips_of_trip_lines
SELECT * EXCLUDE (file_path, line_no, staged_at) FROM good_trips_of_trip_lines
