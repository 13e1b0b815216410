-- uses: refresh_budget_from_actuals
SELECT * EXCLUDE (source) FROM refresh_budget_from_actuals
