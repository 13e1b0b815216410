-- uses: load_budgets
SELECT grain, period, internal_product_code, internal_touchpoint_code,
       load_budgets.total_spend AS planned_spend,
       coalesce(billed, load_budgets.total_spend) AS total_spend,
       if(billed IS NULL, source, 'Cleaned data') AS source
FROM load_budgets
LEFT JOIN (
    SELECT CASE
               WHEN year(period_start) = 2020 THEN '2020'
               WHEN period_start BETWEEN '2022-07-01' AND '2022-12-31' THEN 'H22022'
           END AS period,
           internal_product_code, internal_touchpoint_code,
           coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS billed
    FROM digital_media
    WHERE unit = 'spend'
    GROUP BY ALL
) USING (period, internal_product_code, internal_touchpoint_code)
