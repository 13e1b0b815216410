-- uses: matched_field_records
SELECT region AS internal_geo_code, internal_product_code, internal_touchpoint_code, period_start,
       metric, unit, coalesce(sum(execution), 0) AS value
FROM matched_field_records
WHERE COLUMNS(* EXCLUDE (hcp_id, value, execution)) IS NOT NULL
GROUP BY ALL
