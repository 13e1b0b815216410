SELECT grain, trim(period, ' ') AS period, internal_product_code, internal_touchpoint_code,
       TRY_CAST(trim(total_spend, ' ') AS DOUBLE) AS total_spend, source
FROM (
    SELECT 'semester' AS grain, * RENAME (semester AS period)
    FROM budget_semester
    WHERE regexp_full_match(semester, ' *H[12][0-9]{4} *')
    UNION ALL
    SELECT 'year', *, NULL
    FROM budget_year
    WHERE regexp_full_match(year, ' *[0-9]{4} *')
)
WHERE internal_product_code <> '' AND internal_touchpoint_code <> ''
  AND regexp_full_match(total_spend, ' *-?[0-9]+(\.[0-9]+)? *')
