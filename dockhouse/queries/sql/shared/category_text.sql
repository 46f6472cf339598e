SELECT file_path, line_no, try(decode(line)) AS text FROM category_lines
