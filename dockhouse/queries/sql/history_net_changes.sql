-- uses: changes
WITH earlier AS (
    SELECT * FROM changes, (
        SELECT max(version) AS n FROM table_statements
        WHERE committed_at <= (SELECT max(committed_at) FROM table_statements) - INTERVAL 30 DAY)
    WHERE change_type = 'insert' AND version <= n AND (next_version <= n) IS NOT TRUE
), latest AS (
    SELECT * FROM changes WHERE change_type = 'insert' AND next_version IS NULL
)
SELECT table_name, row_id, 'insert' AS net_change, bikeid, starttime, tripduration
FROM latest ANTI JOIN earlier USING (table_name, row_id)
UNION ALL
SELECT table_name, row_id, 'delete', bikeid, starttime, tripduration
FROM earlier ANTI JOIN latest USING (table_name, row_id)
