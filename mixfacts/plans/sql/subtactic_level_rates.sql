-- uses: semester_unit_costs
SELECT * EXCLUDE (budget_product, budget_touchpoint) FROM semester_unit_costs
