SELECT internal_product_code AS product, hcp_id, sum(volume) AS volume
FROM sell_out
WHERE channel_code IN ('cbrx', 'nbrx_old') AND hcp_id IS NOT NULL AND product IS NOT NULL
  AND NOT isnan(volume)
GROUP BY ALL
HAVING sum(sell_out.volume) > 0
