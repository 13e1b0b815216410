-- uses: dated_execution
SELECT internal_product_code AS pool_product, * FROM dated_execution
UNION ALL
SELECT family, * FROM dated_execution WHERE family <> internal_product_code
