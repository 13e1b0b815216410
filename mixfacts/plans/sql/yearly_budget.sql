-- uses: refresh_budget_from_actuals, load_budgets
SELECT right(semester, 4)::INT AS year, internal_touchpoint_code, internal_product_code,
       sum(total_spend) AS total_spend
FROM (
    SELECT * FROM refresh_budget_from_actuals
    UNION ALL
    SELECT * EXCLUDE (grain) FROM load_budgets WHERE grain = 'year'
)
GROUP BY ALL
