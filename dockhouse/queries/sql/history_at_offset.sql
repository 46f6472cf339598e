-- uses: changes
SELECT * EXCLUDE (version, change_type, next_version, n)
FROM changes, (
    SELECT max(version) AS n FROM table_statements
    WHERE committed_at <= (SELECT max(committed_at) FROM table_statements) - INTERVAL 180 SECOND)
WHERE change_type = 'insert' AND version <= n AND (next_version <= n) IS NOT TRUE
