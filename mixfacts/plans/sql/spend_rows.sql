-- uses: allocate_semester_spend, allocate_annual_spend
SELECT * FROM allocate_semester_spend UNION ALL SELECT * FROM allocate_annual_spend
