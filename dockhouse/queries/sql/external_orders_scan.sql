-- uses: order_lines
SELECT * EXCLUDE (l_region, l_division, field_count) FROM order_lines
