SELECT file_path, min(staged_at) AS staging_time, min(notified_at) AS notice_time
FROM feed_lines GROUP BY file_path
