SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM tv_ratings WHERE unit = 'GRP'
