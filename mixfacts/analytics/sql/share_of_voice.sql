-- uses: harmonize_tv
SELECT internal_geo_code AS region, internal_product_code AS product,
       date_trunc('quarter', period_start)::DATE AS quarter,
       coalesce(sum(value) FILTER (own), 0) AS own_grp,
       coalesce(sum(value) FILTER (NOT own AND NOT isnan(value)), 0) AS competitor_grp,
       own_grp / nullif(own_grp + competitor_grp, 0) AS share
FROM (
    SELECT true AS own, * FROM harmonize_tv
    UNION ALL BY NAME
    SELECT false AS own, * FROM competitor_tv WHERE unit = 'GRP'
)
WHERE region IS NOT NULL AND product IS NOT NULL AND period_start IS NOT NULL
GROUP BY region, product, quarter
