-- uses: trip_records_of_trip_lines
-- The bad trip records, written anew without an empty last field and without words for null.
SELECT file_path, line_no, s.staged_at, array_to_string(list_transform(
    if(len(f) = 17 AND f[17] IS NULL, f[:16], f),
    lambda x, place: if(x IS NULL OR x IN ('n/a', 'unknown') AND place NOT IN (5, 9, 13, 14),
        '', '"' || replace(x, '"', '""') || '"')), ',') AS line
FROM spelled_of_trip_lines s JOIN trip_records_of_trip_lines USING (file_path, line_no)
WHERE fault IS NOT NULL
