-- uses: new_prescription_lines, field_contacts
SELECT product, touchpoint, date_trunc('quarter', day)::DATE AS quarter,
       count(DISTINCT (hcp_id, day)) AS attendances,
       coalesce(sum(volume) FILTER (day - period_start BETWEEN 1 AND 84), 0) AS volume_before,
       coalesce(sum(volume) FILTER (period_start - day BETWEEN 1 AND 84), 0) AS volume_after,
       volume_after / nullif(volume_before, 0) AS lift
FROM field_contacts
LEFT JOIN new_prescription_lines USING (hcp_id, product)
WHERE touchpoint IN ('speaker', 'lunch')
GROUP BY product, touchpoint, quarter
