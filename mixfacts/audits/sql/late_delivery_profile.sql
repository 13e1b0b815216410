-- uses: delivered_rows
SELECT table_name, month, len(lags) AS row_count, lags[(50 * len(lags) + 99) // 100] AS median_lag,
       lags[(99 * len(lags) + 99) // 100] AS p99_lag, lags[-1] AS max_lag
FROM (
    SELECT table_name, date_trunc('month', period_start)::DATE AS month,
           list_sort(list((loaded_at::DATE - period_start)::INT)) AS lags
    FROM delivered_rows
    WHERE period_start IS NOT NULL
    GROUP BY ALL
)
