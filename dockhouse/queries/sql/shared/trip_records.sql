-- uses: spelled_of_$table
SELECT file_path, line_no, line, staged_at,
    whole[1] AS tripduration, moment[2] AS starttime, moment[3] AS stoptime,
    whole[4] AS start_station_id, f[5] AS start_station_name,
    number[6]::DOUBLE AS start_station_latitude, number[7]::DOUBLE AS start_station_longitude,
    whole[8] AS end_station_id, f[9] AS end_station_name,
    number[10]::DOUBLE AS end_station_latitude, number[11]::DOUBLE AS end_station_longitude,
    whole[12] AS bikeid, f[13] AS name, f[14] AS usertype, whole[15] AS birth_year, whole[16] AS gender,
    CASE
        WHEN len(f) IS DISTINCT FROM 16 THEN 'field_count'
        WHEN f[1] IS NOT NULL AND whole[1] IS NULL THEN 'tripduration'
        WHEN f[2] IS NOT NULL AND moment[2] IS NULL THEN 'starttime'
        WHEN f[3] IS NOT NULL AND moment[3] IS NULL THEN 'stoptime'
        WHEN f[4] IS NOT NULL AND whole[4] IS NULL THEN 'start_station_id'
        WHEN f[6] IS NOT NULL AND number[6] IS NULL THEN 'start_station_latitude'
        WHEN f[7] IS NOT NULL AND number[7] IS NULL THEN 'start_station_longitude'
        WHEN f[8] IS NOT NULL AND whole[8] IS NULL THEN 'end_station_id'
        WHEN f[10] IS NOT NULL AND number[10] IS NULL THEN 'end_station_latitude'
        WHEN f[11] IS NOT NULL AND number[11] IS NULL THEN 'end_station_longitude'
        WHEN f[12] IS NOT NULL AND whole[12] IS NULL THEN 'bikeid'
        WHEN f[15] IS NOT NULL AND whole[15] IS NULL THEN 'birth_year'
        WHEN f[16] IS NOT NULL AND whole[16] IS NULL THEN 'gender'
    END AS fault
FROM spelled_of_$table
