WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT *, line || chr(10) || lead(line) OVER onward || chr(10) || lead(line, 2) OVER onward AS three
    FROM lines
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
), judged AS (
    SELECT *, coalesce(regexp_matches(three, '[^\x20\x09-\x0D]'), false)
        AND row_number() OVER (PARTITION BY three ORDER BY doc_id, line_no) > 1 AS is_later
    FROM windows
), marked AS (
    SELECT *,
        bool_or(is_later) OVER (onward ROWS 2 PRECEDING) AS goes,
        bool_or(is_later) OVER (onward ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM judged
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans,
    IF(count(text) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
