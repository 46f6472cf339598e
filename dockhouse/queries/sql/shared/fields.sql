SELECT *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), ''))
    END AS f
FROM (SELECT DISTINCT file_path, line_no, line, staged_at FROM $table)
WHERE replace(line, ' ', '') <> ''
