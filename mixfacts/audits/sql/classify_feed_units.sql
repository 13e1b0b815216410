-- uses: judged_rows
SELECT feed, count(DISTINCT unit) AS unit_count, bool_or(unit IS NULL) AS has_null_unit,
       CASE
           WHEN bool_and(coalesce(unit, '') IN ('impressions', 'clicks')) THEN 'halve'
           WHEN bool_and(by_market AND coalesce(unit, '') = 'GRP') THEN 'weight'
           ELSE 'none'
       END AS rule
FROM judged_rows
GROUP BY feed
