-- uses: refresh_budget_from_actuals, pooled_execution
WITH pools AS (
    SELECT semester, pool_product AS product, tactic AS touchpoint,
           coalesce(sum(value), 0) AS total_execution,
           sum(value) FILTER (
               internal_product_code = 'Resp'
               OR (internal_product_code = 'AM' AND internal_touchpoint_code = 'detailing')
               OR (internal_product_code <> 'AM' AND internal_touchpoint_code <> tactic)
           ) AS unpriced
    FROM pooled_execution
    GROUP BY ALL
)
SELECT semester, product, touchpoint, budget, total_execution,
       coalesce(unpriced, 0) AS unpriced_execution,
       if(total_execution <> 0, budget * unpriced_execution / total_execution, budget) AS stranded,
       CASE
           WHEN total_execution IS NULL THEN 'no_execution'
           WHEN total_execution = 0 THEN 'zero_execution'
           WHEN unpriced_execution <> 0 THEN 'unpriced_rows'
           ELSE 'none'
       END AS reason
FROM (
    SELECT semester, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
           sum(total_spend) AS budget
    FROM refresh_budget_from_actuals
    GROUP BY ALL
)
LEFT JOIN pools USING (semester, product, touchpoint)
