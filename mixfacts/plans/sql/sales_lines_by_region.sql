-- uses: placed_sales_lines
SELECT * EXCLUDE (feed) FROM placed_sales_lines WHERE feed = 'sell_out'
