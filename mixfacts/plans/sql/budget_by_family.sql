-- uses: yearly_budget
SELECT * REPLACE (
    if(internal_touchpoint_code IN ('detailing_excl_pulm_sf', 'detailing_pulm_sf'),
       'detailing', internal_touchpoint_code) AS internal_touchpoint_code,
    if(internal_product_code IN ('AM', 'NP'), 'Resp', internal_product_code)
        AS internal_product_code
)
FROM yearly_budget
