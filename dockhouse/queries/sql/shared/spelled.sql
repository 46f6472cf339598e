-- uses: fields_of_$table
-- Each list holds the fields that are spelled like one type, and null for the others.
SELECT *,
    list_transform(f, lambda x: if(regexp_full_match(x, '-?\d+'), try_cast(x AS BIGINT), NULL)) AS whole,
    list_transform(f, lambda x: if(regexp_full_match(x, '-?\d+(\.\d+)?'), x, NULL)) AS number,
    list_transform(f, lambda x: if(regexp_full_match(x, '\d{4}-\d\d-\d\d'), try_cast(x AS DATE), NULL)) AS day,
    list_transform(f, lambda x: if(
        regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'),
        try_cast(x[1:26] AS TIMESTAMP), NULL)) AS moment
FROM fields_of_$table
