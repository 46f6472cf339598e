-- uses: fields_of_upload_lines
SELECT f[1] AS c1, f[2] AS c2, f[3] AS c3, f[4] AS c4, f[5] AS c5, f[6] AS c6, f[7] AS c7
FROM fields_of_upload_lines
WHERE len(f) = 7 AND file_path LIKE '%/%/%.csv.gz' AND file_path NOT LIKE '%/result00001.csv.gz'
UNION ALL
SELECT f[2], NULL, NULL, NULL, NULL, NULL, NULL
FROM fields_of_upload_lines WHERE '/' || file_path LIKE '%/result00001.csv.gz'
