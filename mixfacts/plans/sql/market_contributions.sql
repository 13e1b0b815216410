-- uses: market_execution, bridge_links
SELECT market_execution.*, region,
       CASE rule WHEN 'halve' THEN value / 2 WHEN 'weight' THEN value * weight ELSE value END
           AS amount
FROM market_execution
JOIN bridge_links
  ON market IS NOT DISTINCT FROM linked_market AND internal_product_code = linked_product
WHERE internal_touchpoint_code IS NOT NULL AND period_start IS NOT NULL
  AND metric IS NOT NULL AND unit IS NOT NULL
