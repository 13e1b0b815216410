-- uses: calibrated_sales_lines, prescriber_regions
SELECT feed, region AS internal_geo_code, internal_product_code, channel_code, period_start,
       frequency, internal_response_geo_code, currency, sale_type,
       coalesce(sum(value), 0) AS value, coalesce(sum(volume), 0) AS volume
FROM calibrated_sales_lines
JOIN prescriber_regions
  ON hcp_id IS NOT DISTINCT FROM mapped_id
 AND internal_product_code IS NOT DISTINCT FROM mapped_product
WHERE COLUMNS(* EXCLUDE (hcp_id, mapped_id, value, volume)) IS NOT NULL
GROUP BY ALL
