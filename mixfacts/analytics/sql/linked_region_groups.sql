-- uses: bridge_links
WITH RECURSIVE reachable(region, other) AS (
    SELECT region, region FROM bridge_links
    UNION
    SELECT reachable.region, far.region
    FROM reachable
    JOIN bridge_links AS near ON near.region = other
    JOIN bridge_links AS far USING (linked_market)
)
SELECT reachable.region, min(other) AS group_id, count(DISTINCT other) AS regions,
       count(DISTINCT linked_market) AS markets
FROM reachable
JOIN bridge_links ON bridge_links.region = other
GROUP BY ALL
