-- uses: changes, last_deletes
SELECT table_name, row_id, bikeid, starttime, tripduration,
    NOT EXISTS (
        SELECT 1 FROM changes c WHERE c.table_name = kept.table_name AND c.row_id = kept.row_id
            AND c.change_type = 'insert' AND c.next_version IS NULL) AS recovered
FROM (
    SELECT * FROM changes WHERE version NOT IN (SELECT delete_version FROM last_deletes)
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY version DESC) = 1) kept
WHERE change_type = 'insert'
