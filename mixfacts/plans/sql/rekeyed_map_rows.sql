SELECT hcp_id, internal_product_code, sub_national_code AS internal_geo_code FROM hcp_map
