-- uses: prescriber_regions
SELECT feed, unit, loaded_at, false AS by_market
FROM (
    SELECT * REPLACE ('field_activity' AS feed) FROM field_activity
    UNION ALL
    SELECT * FROM hcp_activity
)
SEMI JOIN prescriber_regions
  ON hcp_id IS NOT DISTINCT FROM mapped_id
 AND internal_product_code IS NOT DISTINCT FROM mapped_product
UNION ALL SELECT 'tv_ratings', unit, loaded_at, true FROM tv_ratings WHERE unit = 'GRP'
UNION ALL SELECT 'consumer_mail', unit, loaded_at, true FROM consumer_mail
UNION ALL
SELECT 'digital_media', unit, loaded_at, true FROM digital_media WHERE unit IS DISTINCT FROM 'spend'
