-- uses: trip_records_of_trip_lines
SELECT file_path, line AS record_text, if(fault = 'field_count', fault, 'bad_value') AS reason,
    nullif(fault, 'field_count') AS bad_column
FROM trip_records_of_trip_lines WHERE fault IS NOT NULL
