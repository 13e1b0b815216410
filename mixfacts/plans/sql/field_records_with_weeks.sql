-- uses: distinct_field_records
SELECT * REPLACE (day - ((dayofweek(day) + 1) % 7)::INT AS period_start)
FROM (SELECT *, period_start AS day FROM distinct_field_records)
