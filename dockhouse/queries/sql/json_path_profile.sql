-- uses: weather_text, json_records_of_weather_text
WITH RECURSIVE nodes AS (
    SELECT file_path, line_no, '$' AS json_path, doc::JSON AS v
    FROM json_records_of_weather_text WHERE verdict = 'accepted'
    UNION ALL
    SELECT file_path, line_no, json_path || if(json_type(v) = 'ARRAY', '[]', '.' || child.key),
        coalesce(child.value, 'null')
    FROM nodes, json_each(v) child WHERE json_type(v) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
    CASE WHEN json_type(v) = 'VARCHAR' THEN 'string'
        WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(v)) END AS json_type,
    count(*) AS value_count, count(DISTINCT (file_path, line_no)) AS document_count
FROM nodes GROUP BY ALL
