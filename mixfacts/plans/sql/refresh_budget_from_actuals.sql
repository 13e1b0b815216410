-- uses: plan_against_billed
SELECT * EXCLUDE (planned_spend, billed_rows) FROM plan_against_billed
