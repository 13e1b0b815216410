-- uses: distinct_field_records
SELECT 'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS actual_semester,
       internal_product_code AS product, internal_touchpoint_code AS touchpoint, unit,
       'H' || if(month(week) <= 6, 1, 2) || year(week) AS booked_semester,
       count(*) AS records, coalesce(sum(value), 0) AS value
FROM (
    SELECT *, period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week
    FROM distinct_field_records
)
WHERE product IS NOT NULL AND touchpoint IS NOT NULL AND unit IS NOT NULL
  AND actual_semester <> booked_semester
GROUP BY ALL
