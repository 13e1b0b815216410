-- uses: placed_sales_lines
SELECT internal_geo_code, internal_product_code, channel_code, period_start, frequency,
       internal_response_geo_code, currency, sale_type,
       coalesce(sum(value), 0) AS value, coalesce(sum(volume), 0) AS volume,
       max(loaded_at)::DATE AS last_loaded_on
FROM placed_sales_lines
WHERE feed = 'sell_out' AND COLUMNS(* EXCLUDE (hcp_id, value, volume)) IS NOT NULL
GROUP BY ALL
