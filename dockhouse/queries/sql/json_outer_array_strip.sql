-- uses: categories
SELECT file_path, element_index,
    CASE WHEN json_type(v) = 'VARCHAR' THEN 'string'
        WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(v)) END AS json_type,
    if(json_type(v, '$.id') = 'DOUBLE' OR regexp_full_match(v ->> '$.id', '-?\d+(\.\d+)?'),
        try_cast(try_cast(v ->> '$.id' AS DECIMAL(38, 0)) AS BIGINT), NULL) AS category_id,
    if(json_type(v, '$.label') = 'VARCHAR', v ->> '$.label', NULL) AS label
FROM (
    SELECT file_path, unnest(range(json_array_length(doc)::BIGINT)) AS element_index,
        unnest(json_extract(doc, '$[*]')) AS v
    FROM categories WHERE json_type(doc) = 'ARRAY'
    UNION ALL
    SELECT file_path, NULL, doc::JSON FROM categories WHERE json_type(doc) <> 'ARRAY')
