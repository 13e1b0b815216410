-- uses: regional_activity
SELECT * EXCLUDE (feed) FROM regional_activity
UNION ALL
SELECT * EXCLUDE (loaded_at) REPLACE (if(isnan(value), NULL, value) AS value) FROM competitor_tv
