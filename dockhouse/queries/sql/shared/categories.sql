-- uses: category_text, json_records_of_category_text
SELECT file_path, doc FROM json_records_of_category_text WHERE verdict = 'accepted'
