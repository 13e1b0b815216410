-- uses: dated_execution
WITH weekly AS (
    SELECT internal_geo_code AS region, internal_product_code AS product,
           internal_touchpoint_code AS touchpoint, unit, week AS active_week, sum(value) AS value
    FROM dated_execution
    WHERE region IS NOT NULL AND unit IS NOT NULL AND touchpoint <> 'prescriptions'
    GROUP BY ALL
),
calendar AS (
    SELECT region, product, touchpoint, unit,
           unnest(generate_series(min(active_week), max(active_week), INTERVAL 7 DAY))::DATE AS week
    FROM weekly
    GROUP BY region, product, touchpoint, unit
)
SELECT region, product, touchpoint, unit, week,
       coalesce(sum(value) FILTER (active_week = week), 0) AS execution,
       coalesce(sum(value * pow(0.5, (week - active_week) // 7)), 0) AS adstock
FROM calendar
JOIN weekly USING (region, product, touchpoint, unit)
WHERE active_week <= week
GROUP BY ALL
