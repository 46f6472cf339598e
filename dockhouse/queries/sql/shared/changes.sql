-- Each committed change holds from its own version until just before next_version.
SELECT table_name, c.*,
    lead(version) OVER (PARTITION BY table_name, row_id ORDER BY version) AS next_version
FROM (SELECT DISTINCT * FROM trip_changes) c JOIN table_statements USING (version)
WHERE table_name <> '*'
