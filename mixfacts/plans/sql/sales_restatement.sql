-- uses: placed_sales_lines, calibration_lines, build_sales_facts
WITH factor_then AS (
    SELECT sum(volume) FILTER (feed = 'rx_funnel') / sum(volume) FILTER (feed = 'sell_out')
    FROM calibration_lines
    WHERE loaded_at < TIMESTAMP '2023-01-01'
),
summed AS (
    SELECT * EXCLUDE (hcp_id, loaded_at, value, volume),
           coalesce(sum(value / divisor), 0) AS value, coalesce(sum(volume / divisor), 0) AS volume
    FROM (
        SELECT *, if(feed = 'rx_funnel', (FROM factor_then), 1) AS divisor FROM placed_sales_lines
    )
    WHERE loaded_at < TIMESTAMP '2023-01-01'
      AND COLUMNS(* EXCLUDE (hcp_id, value, volume)) IS NOT NULL
    GROUP BY ALL
),
rounded AS (
    SELECT 'published' AS version, * REPLACE (
        if(contains(channel_code, 'nbrx'), round_even(value, 0), value) AS value,
        if(contains(channel_code, 'nbrx'), round_even(volume, 0), volume) AS volume
    )
    FROM summed
)
SELECT internal_geo_code AS region, internal_product_code AS product, channel_code,
       'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester,
       sum(volume) FILTER (version = 'published') AS published_volume,
       sum(value) FILTER (version = 'published') AS published_value,
       sum(volume) FILTER (version = 'current') AS current_volume,
       sum(value) FILTER (version = 'current') AS current_value
FROM (
    SELECT * FROM rounded
    UNION ALL BY NAME
    SELECT * REPLACE ('trx' AS channel_code)
    FROM (FROM rounded WHERE channel_code IN ('cbrx', 'nbrx_old'))
    UNION ALL BY NAME
    SELECT 'current' AS version, * FROM build_sales_facts
)
WHERE period_start < DATE '2023-01-01'
GROUP BY ALL
