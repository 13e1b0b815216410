-- uses: prescriber_regions, bridge_links
WITH by_prescriber AS (
    SELECT * REPLACE ('field_activity' AS feed),
           row_number() OVER (
               PARTITION BY hcp_id, internal_product_code, internal_touchpoint_code, period_start,
                            metric, unit, if(isnan(value), NULL, value)
           ) > 1 AS is_copy
    FROM field_activity
    UNION ALL
    SELECT *, false FROM hcp_activity
),
by_market AS (
    SELECT 'tv_ratings' AS feed,
           * REPLACE (TRY_CAST(trim(internal_geo_code, ' ') AS DOUBLE) AS internal_geo_code),
           unit IS DISTINCT FROM 'GRP' AS not_execution,
           NOT coalesce(regexp_full_match(internal_geo_code, ' *-?[0-9]+(\.[0-9]+)? *'), true)
               AS unreadable
    FROM tv_ratings
    UNION ALL SELECT 'digital_media', *, unit = 'spend', false FROM digital_media
    UNION ALL SELECT 'consumer_mail', *, false, false FROM consumer_mail
),
located AS (
    SELECT *, EXISTS (
        FROM prescriber_regions
        WHERE hcp_id IS NOT DISTINCT FROM mapped_id
          AND internal_product_code IS NOT DISTINCT FROM mapped_product
    ) AS has_region
    FROM by_prescriber
    UNION ALL BY NAME
    SELECT *, NOT unreadable AND EXISTS (
        FROM bridge_links
        WHERE linked_market IS NOT DISTINCT FROM
              if(isnan(internal_geo_code), NULL, internal_geo_code)
          AND linked_product IS NOT DISTINCT FROM internal_product_code
    ) AS has_region
    FROM by_market
)
SELECT feed,
       CASE
           WHEN is_copy THEN 'duplicate'
           WHEN not_execution THEN 'not_execution'
           WHEN NOT has_region THEN 'no_region'
           WHEN internal_product_code IS NULL OR internal_touchpoint_code IS NULL
             OR period_start IS NULL OR metric IS NULL OR unit IS NULL THEN 'null_key'
           ELSE 'used'
       END AS fate,
       count(*) AS row_count, count(*) FILTER (value IS NULL OR isnan(value)) AS missing_values
FROM located
GROUP BY ALL
