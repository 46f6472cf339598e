-- uses: trip_records_of_trip_lines, weather_text, json_records_of_weather_text
SELECT 'trips' AS table_name, (SELECT count(DISTINCT file_path) FROM trip_lines) AS file_count,
    count(*) - count(fault) AS row_count, count(fault) AS rejected_count
FROM trip_records_of_trip_lines
UNION ALL
SELECT 'weather', (SELECT count(DISTINCT file_path) FROM weather_lines),
    count(*) FILTER (verdict = 'accepted'), count(*) FILTER (verdict <> 'accepted')
FROM json_records_of_weather_text
