-- uses: load_budgets, annual_spend
SELECT *,
       CASE
           WHEN allocated IS NULL THEN 'unallocated'
           WHEN round_even(budgeted, 0) = round_even(allocated, 0) THEN 'ok'
           WHEN abs(budgeted - allocated) < 0.001 THEN 'ok'
           ELSE 'mismatch'
       END AS status
FROM (
    SELECT TRY_CAST(period AS INT) AS year, internal_touchpoint_code, internal_product_code,
           sum(total_spend) AS budgeted
    FROM load_budgets
    WHERE grain = 'year'
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT year, internal_touchpoint_code, internal_product_code, sum(value) AS allocated
    FROM annual_spend
    GROUP BY ALL
)
