-- uses: sales_lines, consolidate_field_feeds, prepare_hcp_map
SELECT feed, count(*) AS paired_rows, count(*) FILTER (internal_geo_code IS NULL) AS unmatched_rows,
       round_even(100 * unmatched_rows / paired_rows, 3) AS unmatched_percent
FROM (
    SELECT feed, hcp_id, internal_product_code FROM sales_lines
    UNION ALL SELECT feed, hcp_id, internal_product_code FROM hcp_activity
    UNION ALL SELECT 'field_activity', hcp_id, internal_product_code FROM consolidate_field_feeds
) AS delivered
LEFT JOIN prepare_hcp_map AS lookup
  ON delivered.hcp_id IS NOT DISTINCT FROM lookup.hcp_id
 AND delivered.internal_product_code IS NOT DISTINCT FROM lookup.internal_product_code
GROUP BY feed
