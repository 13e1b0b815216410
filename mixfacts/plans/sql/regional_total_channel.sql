-- uses: rounded_regional_sales
SELECT internal_geo_code, internal_product_code, 'trx' AS channel_code, period_start, frequency,
       internal_response_geo_code, currency, sale_type, sum(value) AS value, sum(volume) AS volume
FROM rounded_regional_sales
WHERE rounded_regional_sales.channel_code IN ('cbrx', 'nbrx_old')
GROUP BY ALL
