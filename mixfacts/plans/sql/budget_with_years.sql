-- uses: refresh_budget_from_actuals
SELECT *, right(semester, 4)::INT AS year FROM refresh_budget_from_actuals
