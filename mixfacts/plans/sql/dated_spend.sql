-- uses: semester_spend, annual_spend
SELECT * FROM semester_spend
UNION ALL
SELECT * FROM annual_spend
