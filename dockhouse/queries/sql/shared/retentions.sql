WITH settings AS (
    SELECT table_name, retention_days FROM table_statements WHERE operation = 'retention'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY version DESC) = 1)
SELECT table_name, min(committed_at) AS created_at,
    (SELECT retention_days FROM settings WHERE table_name = t.table_name) AS own,
    (SELECT retention_days FROM settings WHERE table_name = '*') AS inherited
FROM table_statements t WHERE table_name <> '*' GROUP BY table_name
