-- uses: weekly_sell_out
SELECT *, median(abs(volume - median_volume)) OVER (PARTITION BY region, product, channel_code)
              AS median_deviation
FROM (
    SELECT *, median(volume) OVER (PARTITION BY region, product, channel_code) AS median_volume
    FROM weekly_sell_out
)
QUALIFY median_deviation > 0 AND abs(volume - median_volume) > 6 * median_deviation
