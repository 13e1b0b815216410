-- uses: prescriber_regions, calibration_factor
WITH matched AS (
    SELECT feed, region AS internal_geo_code, internal_product_code, internal_touchpoint_code,
           period_start, metric, unit,
           if(isnan(value), NULL, value)
               / if(feed = 'prescriptions', (SELECT factor FROM calibration_factor), 1)
               / if(bool_and(coalesce(unit, '') IN ('impressions', 'clicks')) OVER by_feed, 2, 1)
               AS amount
    FROM hcp_activity
    JOIN prescriber_regions
      ON hcp_id IS NOT DISTINCT FROM mapped_id
     AND internal_product_code IS NOT DISTINCT FROM mapped_product
    WINDOW by_feed AS (PARTITION BY feed)
)
SELECT * EXCLUDE (amount), coalesce(sum(amount), 0) AS value
FROM matched
WHERE COLUMNS(* EXCLUDE (amount)) IS NOT NULL
GROUP BY ALL
