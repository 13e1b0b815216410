-- uses: sales_lines, prescriber_regions
SELECT sales_lines.*, region AS internal_geo_code
FROM sales_lines
JOIN prescriber_regions
  ON hcp_id IS NOT DISTINCT FROM mapped_id
 AND internal_product_code IS NOT DISTINCT FROM mapped_product
