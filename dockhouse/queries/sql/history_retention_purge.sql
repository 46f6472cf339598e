-- uses: changes, retentions
SELECT table_name, row_id, version, change_type
FROM changes JOIN (
    SELECT table_name, (
        SELECT max(version) FROM table_statements
        WHERE committed_at <= (SELECT max(committed_at) FROM table_statements) - to_days(coalesce(own, inherited)::INT)
    ) AS base
    FROM retentions) USING (table_name)
WHERE base IS NULL OR version > base OR (change_type = 'insert' AND (next_version <= base) IS NOT TRUE)
