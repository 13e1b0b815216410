-- uses: loaded_input, prepare_hcp_map
SELECT sold.*
FROM loaded_input AS sold
LEFT JOIN prepare_hcp_map AS lookup
  ON sold.hcp_id IS NOT DISTINCT FROM lookup.hcp_id
 AND sold.internal_product_code IS NOT DISTINCT FROM lookup.internal_product_code
WHERE internal_geo_code IS NULL
