SELECT 'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester,
       internal_touchpoint_code, internal_product_code,
       coalesce(sum(if(isnan(value), NULL, value)), 0) AS billed, count(*) AS billed_rows
FROM digital_media
WHERE unit = 'spend' AND period_start IS NOT NULL
  AND internal_product_code IS NOT NULL AND internal_touchpoint_code IS NOT NULL
GROUP BY ALL
