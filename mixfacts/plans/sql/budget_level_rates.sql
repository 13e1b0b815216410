-- uses: refresh_budget_from_actuals, execution_at_budget_grain
SELECT semester, internal_product_code, internal_touchpoint_code,
       total_spend / total_execution AS cost_per_exec
FROM refresh_budget_from_actuals
JOIN execution_at_budget_grain USING (semester, internal_product_code, internal_touchpoint_code)
WHERE total_execution <> 0
