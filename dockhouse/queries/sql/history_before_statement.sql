-- uses: changes, last_deletes
SELECT table_name, row_id, statement_id, changes.* EXCLUDE (table_name, row_id, version, change_type, next_version)
FROM changes JOIN last_deletes USING (table_name)
WHERE change_type = 'insert' AND version < delete_version AND (next_version < delete_version) IS NOT TRUE
