-- uses: order_lines
SELECT column_no::BIGINT AS column_no, column_name, data_type, max_length::BIGINT AS max_length,
    column_name = 'l_orderdate' AS from_path, (SELECT count(*) FROM order_lines) - filled AS null_count
FROM (VALUES
    (1, 'l_orderkey', 'bigint', NULL), (2, 'l_productkey', 'bigint', NULL),
    (3, 'l_suppkey', 'bigint', NULL), (4, 'l_linenumber', 'bigint', NULL),
    (5, 'l_quantity', 'decimal(12,2)', NULL), (6, 'l_extendedprice', 'decimal(12,2)', NULL),
    (7, 'l_discount', 'decimal(12,2)', NULL), (8, 'l_tax', 'decimal(12,2)', NULL),
    (9, 'l_returnflag', 'string', 1), (10, 'l_linestatus', 'string', 1),
    (11, 'l_orderdate1', 'date', NULL), (12, 'l_orderdate', 'date', NULL),
    (13, 'l_commitdate', 'date', NULL), (14, 'l_receiptdate', 'date', NULL),
    (15, 'l_shipinstruct', 'string', 25), (16, 'l_shipmode', 'string', 10),
    (17, 'l_comment', 'string', 44)) declared (column_no, column_name, data_type, max_length)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE filled)
USING (column_name)
