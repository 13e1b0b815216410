SELECT DISTINCT hcp_id AS mapped_id, internal_product_code AS mapped_product,
       sub_national_code AS region
FROM hcp_map
WHERE sub_national_code IS NOT NULL
