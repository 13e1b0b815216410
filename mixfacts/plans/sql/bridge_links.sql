SELECT if(isnan(internal_geo_code), NULL, internal_geo_code) AS linked_market,
       internal_product_code AS linked_product,
       sub_national_code AS region,
       nb_hcp_per_dma_key_cross_sub_national_code AS audience,
       nb_hcp_per_dma_key_cross_sub_national_code / nullif(nb_hcp_per_sub_national_code, 0)
           AS weight
FROM market_bridge
WHERE sub_national_code IS NOT NULL
