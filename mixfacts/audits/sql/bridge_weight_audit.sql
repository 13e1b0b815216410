-- uses: bridge_links
SELECT region, linked_product AS product, count(*) AS links,
       count(DISTINCT linked_market) AS markets,
       count(*) FILTER (weight IS NULL) AS unusable_links, coalesce(sum(weight), 0) AS weight_sum,
       CASE WHEN abs(weight_sum - 1) <= 1e-6 THEN 'ok' WHEN weight_sum < 1 THEN 'under' ELSE 'over'
       END AS status
FROM bridge_links
WHERE linked_product IS NOT NULL
GROUP BY region, linked_product
