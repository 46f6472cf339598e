-- uses: categories
SELECT key AS key_name, count(*) FILTER (type <> 'NULL') AS value_count,
    count(*) FILTER (type = 'NULL') AS null_count,
    (SELECT count(*) FROM categories WHERE json_type(doc) = 'OBJECT') - count(*) AS missing_count
FROM categories, json_each(doc) WHERE json_type(doc) = 'OBJECT' GROUP BY key
