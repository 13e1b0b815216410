-- uses: pooled_execution
SELECT semester, pool_product AS internal_product_code, tactic AS internal_touchpoint_code,
       coalesce(sum(value), 0) AS total_execution
FROM pooled_execution
GROUP BY semester, pool_product, tactic
