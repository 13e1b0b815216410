-- uses: budget_by_family, dated_spend
SELECT *,
       CASE
           WHEN allocated IS NULL THEN 'unallocated'
           WHEN round_even(budgeted, 0) = round_even(allocated, 0) THEN 'ok'
           WHEN abs(budgeted - allocated) < 0.001 THEN 'ok'
           ELSE 'mismatch'
       END AS status
FROM (
    SELECT * EXCLUDE (total_spend), sum(total_spend) AS budgeted FROM budget_by_family GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT year, tactic AS internal_touchpoint_code, family AS internal_product_code,
           sum(value) AS allocated
    FROM dated_spend
    GROUP BY year, tactic, family
)
