-- uses: order_lines
SELECT * FROM order_lines WHERE l_orderdate = DATE '1996-11-30'
