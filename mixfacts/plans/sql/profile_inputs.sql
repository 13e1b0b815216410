WITH delivered AS (
    SELECT 'sell_out' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM sell_out
    UNION ALL BY NAME
    SELECT 'rx_funnel' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM rx_funnel
    UNION ALL BY NAME
    SELECT 'field_activity' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM field_activity
    UNION ALL BY NAME
    SELECT 'hcp_activity' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM hcp_activity
    UNION ALL BY NAME
    SELECT 'tv_ratings' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM tv_ratings
    UNION ALL BY NAME
    SELECT 'digital_media' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM digital_media
    UNION ALL BY NAME
    SELECT 'consumer_mail' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM consumer_mail
    UNION ALL BY NAME
    SELECT 'competitor_tv' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM competitor_tv
    UNION ALL BY NAME
    SELECT 'hcp_map' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM hcp_map
    UNION ALL BY NAME
    SELECT 'market_bridge' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM market_bridge
    UNION ALL BY NAME
    SELECT 'budget_semester' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM budget_semester
    UNION ALL BY NAME
    SELECT 'budget_year' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM budget_year
),
cells AS (
    SELECT table_name, column_name, typed[1] AS kind,
           if(kind = 'DOUBLE', nullif(regexp_replace(typed[2], '^-(0\.0|nan)$', '\1'), 'nan'),
              typed[2]) AS cell
    FROM delivered UNPIVOT (typed FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count,
       if(kind = 'VARCHAR', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS text_length
FROM cells
GROUP BY table_name, column_name, kind
