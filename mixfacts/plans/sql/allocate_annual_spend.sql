-- uses: annual_spend
SELECT * EXCLUDE (year, semester, week, tactic, family) FROM annual_spend
