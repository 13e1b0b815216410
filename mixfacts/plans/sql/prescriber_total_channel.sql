-- uses: sales_lines
SELECT hcp_id, internal_product_code, period_start, frequency, internal_response_geo_code, currency,
       sale_type, 'trx' AS channel_code,
       coalesce(sum(value), 0) AS value, coalesce(sum(volume), 0) AS volume
FROM sales_lines
WHERE feed = 'sell_out' AND channel_code IN ('cbrx', 'nbrx_old')
  AND COLUMNS(* EXCLUDE (value, volume)) IS NOT NULL
GROUP BY ALL
