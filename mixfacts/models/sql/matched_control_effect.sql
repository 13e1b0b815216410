-- uses: prescriber_regions, new_prescription_lines, field_contacts
WITH subjects AS (
    SELECT mapped_id AS hcp_id, mapped_product AS product, region, quarter,
           coalesce(sum(volume) FILTER (datediff('quarter', quarter, period_start) = -1), 0)
               AS earlier,
           coalesce(sum(volume) FILTER (datediff('quarter', quarter, period_start) = 1), 0)
               - earlier AS change
    FROM (
        SELECT *,
               unnest(range(DATE '2021-01-01', DATE '2023-01-01', INTERVAL 3 MONTH))::DATE AS quarter
        FROM prescriber_regions
        WHERE mapped_id IS NOT NULL AND mapped_product IS NOT NULL
    )
    LEFT JOIN new_prescription_lines AS lines
      ON lines.hcp_id = mapped_id AND lines.product = mapped_product
    GROUP BY mapped_id, mapped_product, region, quarter
),
treated AS (
    SELECT *
    FROM subjects
    JOIN (
        SELECT DISTINCT hcp_id, product, touchpoint, date_trunc('quarter', day)::DATE AS quarter
        FROM field_contacts
    ) USING (hcp_id, product, quarter)
),
untreated AS (
    SELECT *
    FROM subjects
    JOIN (SELECT DISTINCT product, touchpoint FROM treated) USING (product)
    ANTI JOIN treated USING (hcp_id, product, touchpoint, quarter)
),
pairs AS (
    SELECT treated.*, untreated.change AS control_change
    FROM treated
    LEFT JOIN untreated USING (product, region, touchpoint, quarter)
    QUALIFY rank() OVER (
        PARTITION BY treated.hcp_id, product, region, touchpoint, quarter
        ORDER BY abs(treated.earlier - untreated.earlier)
    ) = 1
)
SELECT product, touchpoint, quarter, count(*) AS treated, count(expected) AS matched,
       avg(change) FILTER (expected IS NOT NULL) AS treated_change,
       avg(change - expected) AS effect
FROM (SELECT * EXCLUDE (control_change), avg(control_change) AS expected FROM pairs GROUP BY ALL)
GROUP BY ALL
