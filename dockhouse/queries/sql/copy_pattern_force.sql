-- uses: fields_of_upload_lines, files_of_upload_lines
SELECT file_path, matched, n AS after_first, n AS after_repeat, 2 * n AS after_forced
FROM (
    SELECT file_path, file_path LIKE '%/%/%.csv.gz' AS matched,
        count(*) FILTER (len(f) = 7 AND file_path LIKE '%/%/%.csv.gz') AS n
    FROM files_of_upload_lines LEFT JOIN fields_of_upload_lines USING (file_path)
    GROUP BY file_path)
