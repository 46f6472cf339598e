-- uses: changes
SELECT * EXCLUDE (change_type, next_version) FROM changes WHERE change_type = 'insert' AND next_version IS NULL
