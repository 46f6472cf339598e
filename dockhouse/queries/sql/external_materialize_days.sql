-- uses: order_lines, files_of_ext_order_lines
SELECT l_orderdate, count(*) FILTER (staging_time <= TIMESTAMP '1996-12-02') AS first_count,
    count(*) AS row_count, first_count <> row_count AS rewritten,
    sum(l_quantity)::DECIMAL(22, 2) AS sum_quantity
FROM order_lines JOIN files_of_ext_order_lines USING (file_path)
WHERE l_orderdate IS NOT NULL GROUP BY l_orderdate
