-- uses: stacked_activity
SELECT internal_geo_code, internal_product_code, internal_touchpoint_code, period_start,
       unit AS metric, unit, 'usa' AS internal_response_geo_code, 'unknown' AS campaign_code, value
FROM stacked_activity
