-- uses: dated_spend, bridge_links, market_execution
WITH bills AS (
    SELECT region, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
           period_start,
           value * CASE if(region IS NULL, 'none', rule)
               WHEN 'halve' THEN 0.5 WHEN 'weight' THEN weight ELSE 1
           END AS amount
    FROM (
        SELECT *, (SELECT min(rule) FROM market_execution WHERE feed = 'digital_media') AS rule
        FROM digital_media
    )
    LEFT JOIN bridge_links
      ON if(isnan(internal_geo_code), NULL, internal_geo_code) IS NOT DISTINCT FROM linked_market
     AND internal_product_code = linked_product
    WHERE unit = 'spend' AND product IS NOT NULL AND touchpoint IS NOT NULL
      AND period_start IS NOT NULL
),
sums AS (
    SELECT 'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester,
           product, touchpoint, region,
           coalesce(sum(amount) FILTER (NOT is_bill), 0) AS allocated,
           coalesce(sum(amount) FILTER (is_bill AND NOT isnan(amount)), 0) AS billed
    FROM (
        SELECT true AS is_bill, * FROM bills
        UNION ALL
        SELECT false, internal_geo_code, internal_product_code, internal_touchpoint_code,
               period_start, value
        FROM dated_spend
        SEMI JOIN digital_media USING (internal_touchpoint_code)
    )
    GROUP BY ALL
)
SELECT *,
       if(region IS NULL, NULL, allocated / nullif(sum(allocated) OVER alike, 0))
           AS allocated_share,
       if(region IS NULL, NULL, billed / nullif(sum(billed) OVER alike, 0)) AS billed_share
FROM sums
WINDOW alike AS (PARTITION BY semester, product, touchpoint, region IS NULL)
