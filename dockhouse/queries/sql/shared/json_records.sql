-- json_valid also accepts trailing commas, NaN and Infinity, so those are sought outside strings.
SELECT file_path, line_no, doc,
    CASE
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN doc IS NULL THEN 'bad_syntax'
        WHEN (SELECT count(*) > count(DISTINCT (parent, key)) FROM json_tree(doc)) THEN 'duplicate_key'
        ELSE 'accepted'
    END AS verdict
FROM (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') THEN text END AS doc
    FROM $table)
WHERE text IS NULL OR replace(text, ' ', '') <> ''
