-- uses: sales_lines
SELECT *
FROM sales_lines
WHERE contains(channel_code, 'nbrx')
  AND period_start BETWEEN DATE '2021-07-01' AND DATE '2022-12-31'
