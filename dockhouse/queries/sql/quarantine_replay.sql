-- uses: trip_records_of_trip_lines, mended_lines, good_trips_of_mended_lines
SELECT bad.file_path, line AS record_text, if(mended.line_no IS NULL, 'rejected', 'recovered') AS status,
    mended.* EXCLUDE (file_path, line_no, staged_at)
FROM (SELECT file_path, line_no, line FROM trip_records_of_trip_lines WHERE fault IS NOT NULL) bad
LEFT JOIN good_trips_of_mended_lines mended ON mended.file_path = bad.file_path AND mended.line_no = bad.line_no
