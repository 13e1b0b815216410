-- uses: delivered_rows
WITH present AS (
    SELECT DISTINCT feed, internal_product_code AS product,
           period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week
    FROM delivered_rows
    WHERE product IS NOT NULL AND period_start IS NOT NULL
)
SELECT feed, product, earlier.week + 7 AS first_week, min(later.week) - 7 AS last_week,
       (min(later.week) - earlier.week) // 7 - 1 AS weeks
FROM present AS earlier
JOIN present AS later USING (feed, product)
WHERE later.week > earlier.week
GROUP BY feed, product, earlier.week
HAVING weeks > 0
