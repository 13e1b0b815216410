SELECT * REPLACE (coalesce(feed, table_name) AS feed)
FROM (
    SELECT 'sell_out' AS table_name, * FROM sell_out
    UNION ALL BY NAME SELECT 'rx_funnel' AS table_name, * FROM rx_funnel
    UNION ALL BY NAME SELECT 'field_activity' AS table_name, * FROM field_activity
    UNION ALL BY NAME SELECT 'hcp_activity' AS table_name, * FROM hcp_activity
    UNION ALL BY NAME SELECT 'tv_ratings' AS table_name, * FROM tv_ratings
    UNION ALL BY NAME SELECT 'digital_media' AS table_name, * FROM digital_media
    UNION ALL BY NAME SELECT 'consumer_mail' AS table_name, * FROM consumer_mail
    UNION ALL BY NAME SELECT 'competitor_tv' AS table_name, * FROM competitor_tv
)
