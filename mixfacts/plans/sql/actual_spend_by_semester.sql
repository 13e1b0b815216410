-- uses: billed_digital_spend
SELECT semester, internal_touchpoint_code, internal_product_code, billed AS total_spend,
       'Cleaned data' AS source
FROM billed_digital_spend
