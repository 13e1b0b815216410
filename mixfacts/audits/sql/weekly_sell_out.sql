-- uses: harmonize_sell_out
SELECT internal_geo_code AS region, internal_product_code AS product, channel_code,
       period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week, sum(volume) AS volume
FROM harmonize_sell_out
GROUP BY ALL
