SELECT * REPLACE (
           if(isnan(internal_geo_code), NULL, internal_geo_code) AS internal_geo_code,
           if(isnan(value), NULL, value) AS value
       ),
       if(unit = 'spend', 'spend', 'execution') AS kind
FROM digital_media
