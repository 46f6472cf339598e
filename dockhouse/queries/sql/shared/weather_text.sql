SELECT file_path, line_no, line AS text FROM weather_lines
