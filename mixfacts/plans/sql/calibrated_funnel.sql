-- uses: calibrated_sales_lines
SELECT * EXCLUDE (feed) FROM calibrated_sales_lines WHERE feed = 'rx_funnel'
