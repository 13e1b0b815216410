-- uses: distinct_field_records, matched_field_records, prescriber_regions, semester_unit_costs
WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record,
           period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week,
           'H' || if(month(week) <= 6, 1, 2) || year(week) AS semester
    FROM distinct_field_records
    WHERE COLUMNS(* EXCLUDE (hcp_id)) IS NOT NULL
)
SELECT hcp_id, internal_product_code AS product, semester, count(DISTINCT record) AS records,
       sum(value * cost_per_exec)
           / (SELECT if(bool_or(execution <> value), 2, 1) FROM matched_field_records) AS spend
FROM records
JOIN prescriber_regions
  ON hcp_id IS NOT DISTINCT FROM mapped_id AND internal_product_code = mapped_product
JOIN semester_unit_costs USING (semester, internal_product_code, internal_touchpoint_code)
GROUP BY hcp_id, internal_product_code, semester
