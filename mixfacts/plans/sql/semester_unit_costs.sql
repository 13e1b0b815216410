-- uses: refresh_budget_from_actuals, execution_at_budget_grain
WITH by_product AS (
    SELECT semester, internal_product_code AS budget_product,
           internal_touchpoint_code AS budget_touchpoint,
           unnest(if(internal_product_code = 'Resp', ['AM', 'NP'], [internal_product_code]))
               AS product,
           total_spend / total_execution AS cost_per_exec
    FROM refresh_budget_from_actuals
    JOIN execution_at_budget_grain USING (semester, internal_product_code, internal_touchpoint_code)
    WHERE total_execution <> 0
)
SELECT semester, budget_product, budget_touchpoint, product AS internal_product_code,
       unnest(if(product = 'AM' AND budget_touchpoint = 'detailing',
                 ['detailing_excl_pulm_sf', 'detailing_pulm_sf'], [budget_touchpoint]))
           AS internal_touchpoint_code,
       cost_per_exec
FROM by_product
