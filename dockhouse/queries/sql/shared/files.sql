SELECT file_path, min(staged_at) AS staging_time FROM $table GROUP BY file_path
