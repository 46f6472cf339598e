-- uses: order_lines, files_of_ext_order_lines
-- The mean is rounded in whole millionths, half away from zero.
SELECT phase, l_orderdate, l_suppkey, count(*) AS line_count, sum(l_quantity)::DECIMAL(22, 2) AS sum_quantity,
    ((sign(sum(l_discount)) * ((abs(sum(l_discount) * 2000000)::HUGEINT + count(l_discount))
        // nullif(2 * count(l_discount), 0)))::DECIMAL(22, 0) * 0.000001)::DECIMAL(16, 6) AS avg_discount
FROM (VALUES ('stale', TIMESTAMP '1996-12-02'), ('refreshed', TIMESTAMP 'infinity')) phases (phase, seen_until)
JOIN (order_lines JOIN files_of_ext_order_lines USING (file_path)) ON staging_time <= seen_until
GROUP BY phase, l_orderdate, l_suppkey
