-- uses: budget_level_rates
SELECT * FROM budget_level_rates WHERE internal_product_code <> 'Resp'
UNION ALL
SELECT semester, unnest(['AM', 'NP']), internal_touchpoint_code, cost_per_exec
FROM budget_level_rates
WHERE internal_product_code = 'Resp'
