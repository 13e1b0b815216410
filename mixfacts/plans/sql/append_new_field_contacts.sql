SELECT * EXCLUDE (feed, loaded_at),
       first(feed ORDER BY loaded_at, feed) AS first_feed, min(loaded_at)::DATE AS first_loaded_on
FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM field_activity)
GROUP BY ALL
