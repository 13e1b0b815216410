-- uses: active_prescribers
SELECT *, coalesce(sum(volume) OVER heavier, 0) AS volume_above,
       10 - floor(10 * volume_above / sum(volume) OVER (PARTITION BY product))::INT AS decile
FROM active_prescribers
WINDOW heavier AS (
    PARTITION BY product ORDER BY volume DESC
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
)
