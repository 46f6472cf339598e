-- uses: changes, retentions
SELECT table_name, created_at,
    (SELECT count(*) FROM changes
     WHERE table_name = r.table_name AND change_type = 'insert' AND next_version IS NULL) AS row_count,
    coalesce(own, inherited) AS retention_days,
    CASE WHEN own IS NOT NULL THEN 'table' WHEN inherited IS NOT NULL THEN 'database' ELSE 'none' END AS retention_from
FROM retentions r
