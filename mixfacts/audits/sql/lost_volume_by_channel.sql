-- uses: calibrated_sales_lines, prepare_hcp_map
SELECT feed, channel_type,
       count(DISTINCT [hcp_id]) FILTER (lost) AS unmatched_prescribers,
       coalesce(sum(volume) FILTER (lost AND contains(channel_code, channel_type)), 0)
           AS lost_volume,
       coalesce(sum(volume) FILTER (contains(channel_code, channel_type)), 0) AS total_volume,
       lost_volume / nullif(total_volume, 0) AS lost_fraction
FROM (
    SELECT sold.*, internal_geo_code IS NULL AS lost, unnest(['cbrx', 'nbrx']) AS channel_type
    FROM calibrated_sales_lines AS sold
    LEFT JOIN prepare_hcp_map AS lookup
      ON sold.hcp_id IS NOT DISTINCT FROM lookup.hcp_id
     AND sold.internal_product_code IS NOT DISTINCT FROM lookup.internal_product_code
)
GROUP BY feed, channel_type
