-- uses: order_lines
SELECT file_path, l_orderkey, l_linenumber, l_orderdate, l_region, l_division FROM order_lines
