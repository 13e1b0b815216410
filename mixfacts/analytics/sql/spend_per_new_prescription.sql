-- uses: dated_spend, dated_sales
SELECT region, product, semester, spend,
       coalesce(sum(volume) FILTER (channel_code = 'nbrx_old'), 0) AS nbrx_volume,
       coalesce(sum(value) FILTER (channel_code = 'trx'), 0) AS trx_value,
       spend / nullif(nbrx_volume, 0) AS spend_per_nbrx,
       spend / nullif(trx_value, 0) AS spend_to_sales
FROM (
    SELECT internal_geo_code AS region, internal_product_code AS product, semester,
           sum(value) AS spend
    FROM dated_spend
    WHERE internal_geo_code IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN dated_sales USING (region, product, semester)
GROUP BY region, product, semester, spend
