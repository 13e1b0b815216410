-- uses: load_budgets, execution_by_year
SELECT year, internal_product_code, internal_touchpoint_code,
       total_spend / total_execution AS cost_per_exec
FROM (SELECT TRY_CAST(period AS INT) AS year, * FROM load_budgets WHERE grain = 'year')
JOIN execution_by_year USING (year, internal_product_code, internal_touchpoint_code)
WHERE total_execution <> 0
