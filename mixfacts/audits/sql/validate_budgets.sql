WITH cells(table_name, column_name, cell, form) AS (
    SELECT 'budget_semester', 'semester', trim(semester, ' '), 'H[12][0-9]{4}' FROM budget_semester
    UNION ALL
    SELECT 'budget_year', 'year', trim(year, ' '), '[0-9]{4}' FROM budget_year
    UNION ALL
    SELECT sheet,
           unnest(['internal_product_code', 'internal_touchpoint_code', 'total_spend']),
           unnest([internal_product_code, internal_touchpoint_code, trim(total_spend, ' ')]),
           unnest(['(?s).*', '(?s).*', '-?[0-9]+(\.[0-9]+)?'])
    FROM (
        SELECT 'budget_semester' AS sheet, * FROM budget_semester
        UNION ALL BY NAME
        SELECT 'budget_year' AS sheet, * FROM budget_year
    )
)
SELECT table_name, column_name, count(form) AS row_count,
       count(form) FILTER (coalesce(cell, '') = '') AS missing_count,
       count(form) FILTER (cell <> '' AND NOT regexp_full_match(cell, form)) AS malformed_count
FROM (
    SELECT 'budget_' || grain AS table_name,
           unnest([grain, 'internal_product_code', 'internal_touchpoint_code', 'total_spend'])
               AS column_name
    FROM (VALUES ('semester'), ('year')) AS sheets(grain)
)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
