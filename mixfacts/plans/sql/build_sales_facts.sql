-- uses: rounded_regional_sales, regional_total_channel
SELECT * FROM rounded_regional_sales UNION ALL SELECT * FROM regional_total_channel
