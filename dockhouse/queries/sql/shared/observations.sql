-- uses: weather_text, json_records_of_weather_text
SELECT file_path, line_no, doc,
    CASE
        WHEN n[1] BETWEEN 0 AND 9999999999 AND n[1] = floor(n[1]) THEN make_timestamp(n[1]::BIGINT * 1000000)
        WHEN regexp_full_match(s[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        THEN try_cast(s[1][1:19] AS TIMESTAMP)
    END AS utc_time,
    timezone('US/Eastern', timezone('UTC', utc_time)) AS observation_time,
    try_cast(round(n[2]) AS BIGINT) AS city_id, s[3] AS city_name, s[4] AS country,
    n[5] AS city_lat, n[6] AS city_lon, try_cast(round(n[7]) AS BIGINT) AS clouds,
    n[8] - 273.15 AS temp_avg, n[9] - 273.15 AS temp_min, n[10] - 273.15 AS temp_max,
    try_cast(round(n[11]) AS BIGINT) AS weather_id, s[12] AS weather, s[13] AS weather_desc,
    s[14] AS weather_icon, n[15] AS wind_dir, n[16] AS wind_speed, n[8:10] AS kelvin
FROM (
    SELECT *,
        list_transform(found, lambda x: if(json_type(x) = 'VARCHAR', x ->> '$', NULL)) AS s,
        list_transform(found, lambda x: if(
            json_type(x) = 'DOUBLE' OR regexp_full_match(x ->> '$', '-?\d+(\.\d+)?'),
            try_cast(x ->> '$' AS DOUBLE), NULL)) AS n
    FROM (
        SELECT *, json_extract(doc, [
            '$.time', '$.city.id', '$.city.name', '$.city.country', '$.city.coord.lat',
            '$.city.coord.lon', '$.clouds.all', '$.main.temp', '$.main.temp_min', '$.main.temp_max',
            '$.weather[0].id', '$.weather[0].main', '$.weather[0].description', '$.weather[0].icon',
            '$.wind.deg', '$.wind.speed']) AS found
        FROM json_records_of_weather_text WHERE verdict = 'accepted'))
