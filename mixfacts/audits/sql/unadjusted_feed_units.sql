-- uses: judged_rows, classify_feed_units, regional_activity
SELECT feed, unit, row_count, first_loaded_on,
       coalesce(unit, '') NOT IN ('impressions', 'clicks') AS bars_halving,
       coalesce(amount, 0) AS regional_value
FROM (
    SELECT feed, unit, count(*) AS row_count, min(loaded_at)::DATE AS first_loaded_on
    FROM judged_rows
    WHERE feed IN (SELECT feed FROM classify_feed_units WHERE rule = 'none')
    GROUP BY ALL
)
LEFT JOIN (SELECT feed, unit, sum(value) AS amount FROM regional_activity GROUP BY ALL)
    USING (feed, unit)
