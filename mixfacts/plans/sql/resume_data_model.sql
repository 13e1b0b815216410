-- uses: build_data_model
SELECT table_name, internal_product_code AS product,
       if(table_name = 'sell_out_own', channel_code, metric) AS series,
       count(*) AS row_count, coalesce(sum(value), 0) AS total_value
FROM build_data_model
GROUP BY ALL
