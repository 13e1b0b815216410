-- uses: consolidate_field_feeds
SELECT *, 'H' || if(month(period_start) <= 6, 1, 2) || year(period_start) AS semester
FROM consolidate_field_feeds
