-- uses: load_budgets
WITH weekly AS (
    SELECT semester, product, touchpoint,
           period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week, plan,
           coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS spend
    FROM (
        SELECT period AS semester, internal_product_code AS product,
               internal_touchpoint_code AS touchpoint, sum(total_spend) AS plan
        FROM load_budgets
        WHERE grain = 'semester'
        GROUP BY ALL
    )
    JOIN digital_media
      ON semester = 'H' || if(month(period_start) <= 6, 1, 2) || year(period_start)
     AND touchpoint = internal_touchpoint_code
     AND (product = internal_product_code
          OR (product = 'Resp' AND internal_product_code IN ('AM', 'NP')))
    WHERE unit = 'spend'
    GROUP BY ALL
)
SELECT *,
       sum(spend) OVER (PARTITION BY semester, product, touchpoint ORDER BY week) AS spend_to_date,
       spend_to_date / nullif(plan, 0) AS plan_used
FROM weekly
