-- uses: sales_lines
SELECT * EXCLUDE (feed) FROM sales_lines WHERE feed = 'sell_out'
