-- uses: market_contributions
SELECT region AS internal_geo_code, internal_product_code, internal_touchpoint_code, period_start,
       metric, unit, coalesce(sum(amount), 0) AS value
FROM market_contributions
WHERE feed = 'consumer_mail'
GROUP BY ALL
