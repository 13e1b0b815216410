SELECT row_number() OVER () AS line, hcp_id, internal_product_code AS product, period_start,
       if(isnan(volume), NULL, volume) AS volume
FROM sell_out
WHERE contains(channel_code, 'nbrx') AND product IS NOT NULL AND period_start IS NOT NULL
