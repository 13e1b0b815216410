-- uses: sales_lines, calibration_factor
SELECT * EXCLUDE (divisor) REPLACE (value / divisor AS value, volume / divisor AS volume)
FROM (
    SELECT *, if(feed = 'rx_funnel', (SELECT factor FROM calibration_factor), 1) AS divisor
    FROM sales_lines
)
