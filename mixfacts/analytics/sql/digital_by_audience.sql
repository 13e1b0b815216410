-- uses: bridge_links
SELECT region, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
       period_start, unit,
       coalesce(sum(if(region IS NULL, value, value * share)) FILTER (NOT isnan(value)), 0) AS value
FROM digital_media
LEFT JOIN (
    SELECT *, audience / sum(audience) OVER (PARTITION BY linked_market, linked_product) AS share
    FROM bridge_links
    WHERE audience > 0
) ON if(isnan(internal_geo_code), NULL, internal_geo_code) IS NOT DISTINCT FROM linked_market
 AND internal_product_code = linked_product
WHERE product IS NOT NULL AND touchpoint IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
