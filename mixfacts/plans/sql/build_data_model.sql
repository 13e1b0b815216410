-- uses: build_sales_facts, build_touchpoint_facts
SELECT table_name, internal_geo_code, internal_product_code, period_start,
       internal_response_geo_code, internal_touchpoint_code, metric, unit, campaign_code,
       channel_code, frequency, currency, sale_type, value, volume
FROM (
    SELECT 'sell_out_own' AS table_name, * FROM build_sales_facts
    UNION ALL BY NAME
    SELECT 'touchpoint_facts' AS table_name, * FROM build_touchpoint_facts
)
