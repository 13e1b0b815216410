-- uses: dated_sales, dated_execution, dated_spend
SELECT region, product, week, coalesce(COLUMNS(* EXCLUDE (region, product, week)), 0)
FROM (
    SELECT region, product,
           unnest(generate_series(DATE '2020-01-04', DATE '2022-12-31', INTERVAL 7 DAY))::DATE
               AS week
    FROM (SELECT DISTINCT region, product FROM dated_sales)
)
LEFT JOIN (
    SELECT region, product, week,
           sum(volume) FILTER (channel_code = 'nbrx_old') AS nbrx_volume,
           sum(volume) FILTER (channel_code = 'trx') AS trx_volume
    FROM dated_sales
    GROUP BY ALL
) USING (region, product, week)
LEFT JOIN (
    SELECT internal_geo_code AS region, internal_product_code AS product, week,
           sum(value) FILTER (tactic = 'detailing') AS detailing,
           sum(value) FILTER (tactic IN ('tv', 'tv_cable')) AS tv_grp,
           sum(value) FILTER (starts_with(tactic, 'digital_') AND unit = 'impressions')
               AS digital_impressions,
           sum(value) FILTER (tactic = 'competitor_tv') AS competitor_grp
    FROM dated_execution
    GROUP BY ALL
) USING (region, product, week)
LEFT JOIN (
    SELECT internal_geo_code AS region, internal_product_code AS product, week, sum(value) AS spend
    FROM dated_spend
    GROUP BY ALL
) USING (region, product, week)
