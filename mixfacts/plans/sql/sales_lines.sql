SELECT * REPLACE (if(isnan(value), NULL, value) AS value, if(isnan(volume), NULL, volume) AS volume)
FROM (
    SELECT 'sell_out' AS feed, * FROM sell_out
    UNION ALL
    SELECT 'rx_funnel', * FROM rx_funnel
)
