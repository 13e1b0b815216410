-- uses: load_budgets, billed_digital_spend
SELECT semester, internal_product_code, internal_touchpoint_code,
       coalesce(billed, plan.total_spend) AS total_spend,
       if(billed IS NULL, source, 'Cleaned data') AS source,
       plan.total_spend AS planned_spend, coalesce(billed_rows, 0) AS billed_rows
FROM (SELECT period AS semester, * FROM load_budgets WHERE grain = 'semester') AS plan
LEFT JOIN (SELECT * FROM billed_digital_spend WHERE semester = 'H22022')
    USING (semester, internal_product_code, internal_touchpoint_code)
