-- uses: semester_spend
SELECT * EXCLUDE (year, semester, week, tactic, family) FROM semester_spend
