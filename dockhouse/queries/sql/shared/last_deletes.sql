SELECT table_name, max(version) AS delete_version, arg_max(statement_id, version) AS statement_id
FROM table_statements WHERE operation = 'delete' AND table_name <> '*' GROUP BY table_name
