WITH copies AS (
    SELECT (hcp_id, internal_product_code, internal_touchpoint_code, period_start, metric, unit,
            if(isnan(value), NULL, value)) AS record,
           feed, count(*) AS deliveries
    FROM field_activity
    GROUP BY ALL
)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS records
FROM copies AS a
JOIN copies AS b ON a.record IS NOT DISTINCT FROM b.record
WHERE a.feed < b.feed OR (a.feed = b.feed AND a.deliveries > 1)
GROUP BY ALL
