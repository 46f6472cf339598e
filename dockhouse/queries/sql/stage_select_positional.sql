-- uses: fields_of_upload_lines
SELECT file_path, f[2] AS field_2, f[7] AS field_7, f[8] AS field_8 FROM fields_of_upload_lines
