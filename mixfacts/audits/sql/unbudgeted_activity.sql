-- uses: dated_execution, semester_unit_costs, annual_unit_costs, load_budgets
WITH rated AS (
    SELECT semester, internal_product_code, internal_touchpoint_code FROM semester_unit_costs
    UNION
    SELECT unnest(['H1', 'H2']) || year, internal_product_code, internal_touchpoint_code
    FROM annual_unit_costs
),
paid AS (
    SELECT if(code IN ('detailing_excl_pulm_sf', 'detailing_pulm_sf'), 'detailing', code)
    FROM (
        SELECT internal_touchpoint_code AS code FROM budget_semester
        UNION
        SELECT internal_touchpoint_code FROM budget_year
    )
),
budgeted AS (
    SELECT period[-4:] || unnest(if(grain = 'year', ['H1', 'H2'], [period[:2]])) AS half_year
    FROM load_budgets
),
unpriced AS (
    SELECT semester, internal_product_code AS product, internal_touchpoint_code AS touchpoint,
           sum(value) AS execution, count(*) AS valued_rows, semester[3:] || semester[:2] AS own
    FROM dated_execution
    ANTI JOIN rated USING (semester, internal_product_code, internal_touchpoint_code)
    WHERE value IS NOT NULL AND tactic IN (FROM paid)
    GROUP BY ALL
    HAVING execution <> 0
)
SELECT * EXCLUDE (own),
       CASE
           WHEN own IN (FROM budgeted) THEN 'no_rate'
           WHEN own > (SELECT min(half_year) FROM budgeted)
                AND own < (SELECT max(half_year) FROM budgeted) THEN 'missing_period'
           ELSE 'outside_budgets'
       END AS reason
FROM unpriced
