SELECT internal_geo_code, internal_product_code, sub_national_code,
       count(DISTINCT hcp_id) AS nb_hcp_per_dma_key_cross_sub_national_code,
       nb_hcp_per_sub_national_code
FROM hcp_map
JOIN (
    SELECT internal_product_code, sub_national_code,
           count(DISTINCT hcp_id) AS nb_hcp_per_sub_national_code
    FROM hcp_map
    GROUP BY ALL
) USING (internal_product_code, sub_national_code)
WHERE hcp_id IS NOT NULL AND NOT isnan(internal_geo_code)
GROUP BY ALL
