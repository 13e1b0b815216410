-- uses: field_contacts, prescriber_regions
SELECT region, product, touchpoint, 'H' || if(month(week) <= 6, 1, 2) || year(week) AS semester,
       count(*) AS contacts, count(DISTINCT hcp_id) AS reached, audience,
       reached / audience AS reach, contacts / reached AS frequency
FROM (SELECT *, day - ((dayofweek(day) + 1) % 7)::INT AS week FROM field_contacts)
JOIN (
    SELECT *, count(mapped_id) OVER (PARTITION BY region, mapped_product) AS audience
    FROM prescriber_regions
) ON hcp_id = mapped_id AND product = mapped_product
GROUP BY region, product, touchpoint, semester, audience
