SELECT file_path,
    first(file_path) OVER (PARTITION BY content ORDER BY staging_time, file_path) AS original_path,
    len(content) AS line_count
FROM (
    SELECT file_path, list(line ORDER BY line_no) AS content, min(staged_at) AS staging_time
    FROM trip_lines GROUP BY file_path)
QUALIFY file_path <> original_path
