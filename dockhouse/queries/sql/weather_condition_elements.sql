-- uses: observations
SELECT city_id, observation_time, element_index,
    if(json_type(v, '$.id') = 'DOUBLE' OR regexp_full_match(v ->> '$.id', '-?\d+(\.\d+)?'),
        try_cast(try_cast(v ->> '$.id' AS DECIMAL(38, 0)) AS BIGINT), NULL) AS weather_id,
    if(json_type(v, '$.main') = 'VARCHAR', v ->> '$.main', NULL) AS weather,
    if(json_type(v, '$.description') = 'VARCHAR', v ->> '$.description', NULL) AS weather_desc
FROM (
    -- The list of one element keeps a row for an observation that reports nothing.
    SELECT city_id, observation_time, unnest([0]),
        unnest(range(json_array_length(doc, '$.weather')::BIGINT)) AS element_index,
        unnest(json_extract(doc, '$.weather[*]')) AS v
    FROM observations)
