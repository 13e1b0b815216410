-- uses: dated_execution, dated_spend, semester_unit_costs, annual_unit_costs
SELECT semester, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
       coalesce(by_semester, 0) AS semester_budgets, coalesce(by_year, 0) AS annual_budgets,
       execution, spend
FROM (
    SELECT year, semester, internal_product_code, internal_touchpoint_code, sum(value) AS execution
    FROM dated_execution
    GROUP BY ALL
)
NATURAL JOIN (
    SELECT semester, internal_product_code, internal_touchpoint_code, sum(value) AS spend
    FROM dated_spend
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT semester, internal_product_code, internal_touchpoint_code, count(*) AS by_semester
    FROM semester_unit_costs
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT year, internal_product_code, internal_touchpoint_code, count(*) AS by_year
    FROM annual_unit_costs
    GROUP BY ALL
)
WHERE semester_budgets + annual_budgets > 1
