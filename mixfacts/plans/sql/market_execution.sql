-- uses: readable_airings
WITH numbered AS (
    SELECT 'digital_media' AS feed, * FROM digital_media WHERE unit IS DISTINCT FROM 'spend'
    UNION ALL
    SELECT 'consumer_mail', * FROM consumer_mail
    UNION ALL
    SELECT 'tv_ratings', * FROM readable_airings
)
SELECT feed, if(isnan(internal_geo_code), NULL, internal_geo_code) AS market, internal_product_code,
       internal_touchpoint_code, period_start, metric, unit, if(isnan(value), NULL, value) AS value,
       loaded_at,
       CASE
           WHEN bool_and(coalesce(unit, '') IN ('impressions', 'clicks')) OVER by_feed THEN 'halve'
           WHEN bool_and(coalesce(unit, '') = 'GRP') OVER by_feed THEN 'weight'
           ELSE 'none'
       END AS rule
FROM numbered
WINDOW by_feed AS (PARTITION BY feed)
