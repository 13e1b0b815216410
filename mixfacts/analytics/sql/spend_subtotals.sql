-- uses: dated_spend
SELECT grouping(year, family, tactic, internal_geo_code)::INT AS level,
       year, family, tactic, internal_geo_code AS region,
       sum(value) AS spend, count(*) AS spend_rows
FROM dated_spend
GROUP BY CUBE (year, family, tactic, internal_geo_code)
HAVING spend_rows > 0
