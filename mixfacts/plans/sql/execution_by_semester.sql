-- uses: dated_execution
SELECT semester, internal_product_code, internal_touchpoint_code,
       coalesce(sum(value), 0) AS total_execution
FROM dated_execution
GROUP BY ALL
