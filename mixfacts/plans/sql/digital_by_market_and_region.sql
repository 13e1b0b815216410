-- uses: market_execution, bridge_links
SELECT delivered.*, region AS internal_geo_code, nullif(count(region), 0) AS links,
       sum(weight) AS weight
FROM (
    SELECT market, internal_product_code, internal_touchpoint_code, period_start, metric, unit,
           coalesce(sum(value), 0) AS value
    FROM market_execution
    WHERE feed = 'digital_media'
    GROUP BY ALL
) AS delivered
LEFT JOIN bridge_links
  ON market IS NOT DISTINCT FROM linked_market
 AND internal_product_code IS NOT DISTINCT FROM linked_product
GROUP BY ALL
