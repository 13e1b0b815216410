-- uses: build_data_model
WITH facts AS (
    SELECT *, period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week,
           [internal_geo_code, internal_product_code, period_start::VARCHAR,
            internal_response_geo_code]
           || if(table_name = 'sell_out_own', [channel_code, frequency, currency, sale_type],
                 [internal_touchpoint_code, metric, unit, campaign_code]) AS keys
    FROM build_data_model
),
regions AS (
    SELECT sub_national_code FROM hcp_map UNION SELECT sub_national_code FROM market_bridge
),
checked AS (
    SELECT table_name, period_start,
           list_count(keys) < 8 AS null_key,
           coalesce(isnan(value), true) AS missing_value,
           count(*) OVER (PARTITION BY table_name, keys) > 1 AS repeated_key,
           internal_geo_code IS NOT NULL
               AND NOT EXISTS (FROM regions WHERE sub_national_code = internal_geo_code)
               AS unknown_region,
           coalesce(week <> period_start, false) AS off_week,
           internal_geo_code IS NULL OR internal_product_code IS NULL OR week IS NULL
               OR min(table_name) OVER cell = max(table_name) OVER cell AS no_counterpart
    FROM facts
    WINDOW cell AS (PARTITION BY internal_geo_code, internal_product_code, week)
)
SELECT table_name, check_name, count(*) AS row_count, count(*) FILTER (fails) AS failed_rows,
       min(period_start) FILTER (fails) AS first_period,
       max(period_start) FILTER (fails) AS last_period
FROM checked UNPIVOT (
    fails FOR check_name IN (
        null_key, missing_value, repeated_key, unknown_region, off_week, no_counterpart
    )
)
GROUP BY ALL
