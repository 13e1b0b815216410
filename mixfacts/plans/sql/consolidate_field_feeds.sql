-- uses: distinct_field_records
SELECT * REPLACE (period_start - ((dayofweek(period_start) + 1) % 7)::INT AS period_start)
FROM distinct_field_records
