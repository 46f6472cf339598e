-- uses: trip_records_of_$table
SELECT * EXCLUDE (line, fault) FROM trip_records_of_$table WHERE fault IS NULL
