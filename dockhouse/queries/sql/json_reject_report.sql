-- uses: category_text, json_records_of_category_text
SELECT file_path, verdict, count(*) AS record_count FROM json_records_of_category_text GROUP BY ALL
