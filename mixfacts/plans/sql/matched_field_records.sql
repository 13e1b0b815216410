-- uses: consolidate_field_feeds, prescriber_regions
SELECT consolidate_field_feeds.*, region,
       if(bool_and(coalesce(unit, '') IN ('impressions', 'clicks')) OVER (), value / 2, value)
           AS execution
FROM consolidate_field_feeds
JOIN prescriber_regions
  ON hcp_id IS NOT DISTINCT FROM mapped_id
 AND internal_product_code IS NOT DISTINCT FROM mapped_product
