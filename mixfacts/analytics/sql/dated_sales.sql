-- uses: build_sales_facts
SELECT internal_geo_code AS region, internal_product_code AS product, channel_code,
       'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester,
       period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week, value, volume
FROM build_sales_facts
