-- uses: build_execution_facts, spend_rows
SELECT * FROM build_execution_facts UNION ALL SELECT * FROM spend_rows
