-- uses: order_lines, files_of_ext_order_lines
SELECT phase, count(DISTINCT file_path) AS file_count, count(file_path) AS row_count,
    sum(l_quantity)::DECIMAL(22, 2) AS sum_quantity
FROM (VALUES
    ('declared', NULL), ('first_refresh', TIMESTAMP '1996-12-02'),
    ('files_added', TIMESTAMP '1996-12-02'), ('second_refresh', TIMESTAMP 'infinity')) phases (phase, seen_until)
LEFT JOIN (order_lines JOIN files_of_ext_order_lines USING (file_path)) ON staging_time <= seen_until
GROUP BY phase
