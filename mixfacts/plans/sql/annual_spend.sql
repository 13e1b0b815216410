-- uses: dated_execution, annual_unit_costs
SELECT dated_execution.* REPLACE ('spend_value' AS metric, value * cost_per_exec AS value)
FROM dated_execution
JOIN annual_unit_costs USING (year, internal_product_code, internal_touchpoint_code)
WHERE dated_execution.value IS NOT NULL
