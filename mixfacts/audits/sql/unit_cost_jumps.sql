-- uses: budget_level_rates
SELECT *, cost_per_exec / nullif(previous_cost, 0) AS change
FROM (
    SELECT *, lag(semester) OVER in_time AS previous_semester,
           lag(cost_per_exec) OVER in_time AS previous_cost
    FROM (
        SELECT semester, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
               sum(cost_per_exec) AS cost_per_exec
        FROM budget_level_rates
        GROUP BY ALL
    )
    WINDOW in_time AS (PARTITION BY product, touchpoint ORDER BY right(semester, 4), semester)
)
WHERE cost_per_exec <> previous_cost AND (previous_cost = 0 OR change < 0.5 OR change > 2)
