SELECT 'trips' AS table_name, count(*)::DOUBLE AS row_count FROM trips
UNION ALL SELECT 'trip_changes', count(*) FROM trip_changes
UNION ALL SELECT 'weather_lines', count(*) FROM weather_lines
UNION ALL SELECT 'proc_calls', count(*) FROM proc_calls
