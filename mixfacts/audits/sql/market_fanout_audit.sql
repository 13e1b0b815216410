-- uses: market_execution, market_contributions, bridge_links
SELECT feed, market, product, unit, input_value,
       (SELECT count(*) FROM bridge_links
        WHERE linked_market IS NOT DISTINCT FROM market AND linked_product = product) AS links,
       regional_value
FROM (
    SELECT feed, market, internal_product_code AS product, unit,
           coalesce(sum(value), 0) AS input_value, coalesce(sum(amount), 0) AS regional_value
    FROM (
        SELECT * FROM market_execution WHERE COLUMNS(* EXCLUDE (market, value)) IS NOT NULL
        UNION ALL BY NAME
        SELECT * EXCLUDE (value) FROM market_contributions
    )
    WHERE feed <> 'tv_ratings'
    GROUP BY ALL
)
