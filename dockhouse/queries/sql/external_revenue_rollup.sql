-- uses: order_lines
SELECT (3 - bit_count(grouping(l_orderdate, l_region, l_division)))::BIGINT AS group_level,
    l_orderdate, l_region, l_division, count(*) AS line_count,
    sum(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount))::DECIMAL(38, 4) AS revenue
FROM order_lines GROUP BY ROLLUP (l_orderdate, l_region, l_division) HAVING count(*) > 0
