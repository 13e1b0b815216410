SELECT DISTINCT hcp_id, internal_product_code, internal_touchpoint_code, period_start, metric, unit,
       if(isnan(value), NULL, value) AS value
FROM field_activity
