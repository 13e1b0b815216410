-- uses: dated_execution, semester_unit_costs
SELECT dated_execution.* REPLACE ('spend_value' AS metric, value * cost_per_exec AS value)
FROM dated_execution
JOIN semester_unit_costs USING (semester, internal_product_code, internal_touchpoint_code)
WHERE dated_execution.value IS NOT NULL
