-- uses: changes
SELECT s.version, s.table_name, s.operation,
    count(*) FILTER (is_live AND NOT was_live) AS rows_added,
    count(*) FILTER (was_live AND NOT is_live) AS rows_removed, count(*) FILTER (is_live) AS row_count
FROM table_statements s LEFT JOIN (
    SELECT t.version, bool_or(c.next_version IS DISTINCT FROM t.version) AS is_live,
        bool_or(c.version < t.version) AS was_live
    FROM table_statements t JOIN changes c USING (table_name)
    WHERE change_type = 'insert' AND t.version BETWEEN c.version AND coalesce(c.next_version, t.version)
    GROUP BY t.version, row_id) USING (version)
WHERE s.table_name <> '*' GROUP BY ALL
