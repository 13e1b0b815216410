-- uses: new_prescription_lines, field_contacts
SELECT product, 'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester,
       touchpoint, count(*) AS sales_rows, coalesce(sum(volume), 0) AS volume
FROM (
    SELECT sold.*, touchpoint
    FROM new_prescription_lines AS sold
    LEFT JOIN field_contacts AS contact
      ON sold.hcp_id = contact.hcp_id AND sold.product = contact.product
     AND period_start - day BETWEEN 1 AND 90
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY day DESC, touchpoint) = 1
)
GROUP BY ALL
