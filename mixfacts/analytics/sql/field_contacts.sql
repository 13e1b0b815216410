SELECT DISTINCT hcp_id, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
       period_start AS day
FROM field_activity
WHERE value > 0 AND NOT isnan(value) AND COLUMNS(* EXCLUDE (metric, unit)) IS NOT NULL
