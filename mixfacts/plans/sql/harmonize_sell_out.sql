-- uses: upsert_sales_deliveries
SELECT * EXCLUDE (last_loaded_on) FROM upsert_sales_deliveries
