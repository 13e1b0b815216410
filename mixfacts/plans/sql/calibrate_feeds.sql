-- uses: calibrated_sales_lines, calibration_factor
SELECT feed, hcp_id, internal_product_code, period_start, channel_code, frequency,
       internal_response_geo_code, currency, sale_type,
       NULL AS internal_touchpoint_code, NULL AS metric, NULL AS unit, value, volume
FROM calibrated_sales_lines
WHERE feed = 'rx_funnel'
UNION ALL
SELECT feed, hcp_id, internal_product_code, period_start, NULL, NULL, NULL, NULL, NULL,
       internal_touchpoint_code, metric, unit,
       if(isnan(value), NULL, value) / (SELECT factor FROM calibration_factor), NULL
FROM hcp_activity
WHERE feed = 'prescriptions'
