-- uses: prescriber_regions
SELECT mapped_id AS hcp_id, mapped_product AS product, region_count, regions,
       coalesce(sum(volume) FILTER (NOT isnan(volume)), 0) AS volume,
       coalesce(sum(volume * (region_count - 1)) FILTER (NOT isnan(volume)), 0) AS excess_volume
FROM (
    SELECT mapped_id, mapped_product, count(*) AS region_count,
           string_agg(region, ',' ORDER BY region) AS regions
    FROM prescriber_regions
    GROUP BY ALL
)
LEFT JOIN sell_out
  ON hcp_id IS NOT DISTINCT FROM mapped_id
 AND internal_product_code IS NOT DISTINCT FROM mapped_product
WHERE region_count > 1
GROUP BY ALL
