-- uses: semester_spend, dated_execution, load_budgets, execution_at_budget_grain
-- uses: semester_unit_costs
WITH planned_costs AS (
    SELECT semester, internal_product_code AS budget_product,
           internal_touchpoint_code AS budget_touchpoint,
           total_spend / nullif(total_execution, 0) AS cost_per_exec
    FROM (SELECT period AS semester, * FROM load_budgets WHERE grain = 'semester')
    JOIN execution_at_budget_grain USING (semester, internal_product_code, internal_touchpoint_code)
),
planned_spend AS (
    SELECT dated_execution.* REPLACE (value * cost_per_exec AS value)
    FROM planned_costs
    JOIN (SELECT DISTINCT * EXCLUDE (cost_per_exec) FROM semester_unit_costs)
        USING (semester, budget_product, budget_touchpoint)
    JOIN dated_execution USING (semester, internal_product_code, internal_touchpoint_code)
    WHERE dated_execution.value IS NOT NULL
)
SELECT semester, internal_geo_code AS region, internal_product_code AS product,
       internal_touchpoint_code AS touchpoint,
       sum(value) FILTER (NOT refreshed) AS spend_before,
       sum(value) FILTER (refreshed) AS spend_after,
       count(*) FILTER (refreshed) AS row_count
FROM (
    SELECT false AS refreshed, * FROM planned_spend
    UNION ALL BY NAME
    SELECT true AS refreshed, * FROM semester_spend
)
GROUP BY ALL
