-- uses: calibration_lines, prescriber_regions
WITH RECURSIVE monthly AS (
    SELECT mapped_product AS product, region, date_trunc('month', period_start)::DATE AS month,
           sum(volume) FILTER (feed = 'rx_funnel') AS funnel_volume,
           sum(volume) FILTER (feed = 'sell_out') AS trusted
    FROM calibration_lines
    JOIN prescriber_regions
      ON hcp_id IS NOT DISTINCT FROM mapped_id AND internal_product_code = mapped_product
    GROUP BY ALL
),
steps AS (
    SELECT 0 AS step, *, funnel_volume AS raked_volume,
           sum(trusted) OVER (PARTITION BY product, region) AS region_target,
           sum(trusted) OVER (PARTITION BY product, month) AS month_target
    FROM monthly
    QUALIFY funnel_volume > 0
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        raked_volume * CASE
            WHEN step % 2 = 0 AND region_target > 0
                THEN region_target / sum(raked_volume) OVER (PARTITION BY product, region)
            WHEN step % 2 = 1 AND month_target > 0
                THEN month_target / sum(raked_volume) OVER (PARTITION BY product, month)
            ELSE 1
        END AS raked_volume
    )
    FROM steps
    WHERE step < 40
)
SELECT product, region, month, funnel_volume, raked_volume FROM steps WHERE step = 40
