-- uses: consolidate_field_feeds, prescriber_regions
SELECT feed, region AS internal_geo_code, internal_product_code, internal_touchpoint_code,
       period_start, metric, unit, coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS value
FROM (
    SELECT * EXCLUDE (loaded_at) FROM hcp_activity
    UNION ALL BY NAME
    SELECT 'field_activity' AS feed, * FROM consolidate_field_feeds
)
JOIN prescriber_regions
  ON hcp_id IS NOT DISTINCT FROM mapped_id AND internal_product_code = mapped_product
WHERE COLUMNS(* EXCLUDE (hcp_id, mapped_id, value)) IS NOT NULL
GROUP BY ALL
