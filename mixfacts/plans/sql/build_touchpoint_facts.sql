-- uses: build_execution_facts, allocate_semester_spend, allocate_annual_spend
SELECT * FROM build_execution_facts
UNION ALL SELECT * FROM allocate_semester_spend
UNION ALL SELECT * FROM allocate_annual_spend
