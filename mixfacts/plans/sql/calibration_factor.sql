-- uses: calibration_lines
SELECT coalesce(sum(volume) FILTER (feed = 'rx_funnel'), 0) AS funnel_volume,
       coalesce(sum(volume) FILTER (feed = 'sell_out'), 0) AS sell_out_volume,
       funnel_volume / nullif(sell_out_volume, 0) AS factor
FROM calibration_lines
