-- uses: dated_sales
WITH weekly AS (
    SELECT region, product, week, sum(volume) AS volume
    FROM dated_sales
    WHERE channel_code = 'trx'
    GROUP BY ALL
)
SELECT region, product, this.week, this.volume,
       sum(other.volume) FILTER (this.week - other.week BETWEEN 0 AND 84) AS rolling_volume,
       coalesce(sum(other.volume) FILTER (this.week - other.week BETWEEN 364 AND 448), 0)
           AS prior_volume,
       rolling_volume / nullif(prior_volume, 0) AS year_ratio
FROM weekly AS this
JOIN weekly AS other USING (region, product)
GROUP BY region, product, this.week, this.volume
