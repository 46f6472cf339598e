-- uses: trip_records_of_trip_lines, weather_text, json_records_of_weather_text
SELECT 'trips' AS table_name, if(fault = 'field_count', fault, 'bad_value') AS reject_reason,
    nullif(fault, 'field_count') AS reject_column, count(*) AS record_count,
    count(DISTINCT file_path) AS file_count
FROM trip_records_of_trip_lines WHERE fault IS NOT NULL GROUP BY fault
UNION ALL
SELECT 'weather', verdict, NULL, count(*), count(DISTINCT file_path)
FROM json_records_of_weather_text WHERE verdict <> 'accepted' GROUP BY verdict
