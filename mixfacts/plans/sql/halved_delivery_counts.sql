-- uses: market_contributions
SELECT feed, region AS internal_geo_code, internal_product_code, internal_touchpoint_code,
       period_start, metric, unit, coalesce(sum(value / 2), 0) AS value
FROM market_contributions
WHERE unit IN ('impressions', 'clicks')
GROUP BY ALL
