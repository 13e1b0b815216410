SELECT TRY_CAST(trim(internal_geo_code, ' ') AS DOUBLE) AS market,
       * EXCLUDE (internal_geo_code) REPLACE (if(isnan(value), NULL, value) AS value)
FROM tv_ratings
WHERE unit = 'GRP'
  AND coalesce(regexp_full_match(internal_geo_code, ' *-?[0-9]+(\.[0-9]+)? *'), true)
