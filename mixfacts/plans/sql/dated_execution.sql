-- uses: build_execution_facts
SELECT *, year(period_start)::INT AS year,
       'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester,
       period_start - ((dayofweek(period_start) + 1) % 7)::INT AS week,
       if(internal_touchpoint_code IN ('detailing_excl_pulm_sf', 'detailing_pulm_sf'),
          'detailing', internal_touchpoint_code) AS tactic,
       if(internal_product_code IN ('AM', 'NP'), 'Resp', internal_product_code) AS family
FROM build_execution_facts
WHERE period_start IS NOT NULL
  AND internal_product_code IS NOT NULL AND internal_touchpoint_code IS NOT NULL
