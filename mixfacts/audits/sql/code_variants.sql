-- uses: delivered_rows
WITH all_rows AS (
    SELECT * EXCLUDE (internal_geo_code) FROM delivered_rows
    UNION ALL BY NAME SELECT 'hcp_map' AS table_name, * FROM hcp_map
    UNION ALL BY NAME SELECT 'market_bridge' AS table_name, * FROM market_bridge
    UNION ALL BY NAME SELECT 'budget_semester' AS table_name, * FROM budget_semester
    UNION ALL BY NAME SELECT 'budget_year' AS table_name, * FROM budget_year
),
cells AS (
    SELECT table_name, column_name, code
    FROM all_rows UNPIVOT (
        code FOR column_name IN (
            internal_product_code, internal_touchpoint_code, channel_code, metric, unit, currency,
            sale_type, frequency, internal_response_geo_code, sub_national_code
        )
    )
),
spellings AS (
    SELECT column_name, code,
           first(code) OVER (
               PARTITION BY column_name, lower(trim(code, ' ')) ORDER BY count(*) DESC, code
           ) AS usual_code
    FROM cells
    GROUP BY column_name, code
),
mapped_ids AS (
    SELECT hcp_id AS usual_code
    FROM hcp_map
    GROUP BY hcp_id
    QUALIFY row_number() OVER (
        PARTITION BY lower(trim(hcp_id, ' ')) ORDER BY count(*) DESC, hcp_id
    ) = 1
)
SELECT table_name, column_name, code, usual_code, count(*) AS row_count
FROM cells
JOIN spellings USING (column_name, code)
WHERE code <> usual_code
GROUP BY ALL
UNION ALL
SELECT table_name, 'hcp_id', hcp_id, usual_code, count(*)
FROM delivered_rows
ANTI JOIN hcp_map USING (hcp_id)
JOIN mapped_ids ON lower(trim(hcp_id, ' ')) = lower(trim(usual_code, ' '))
GROUP BY ALL
