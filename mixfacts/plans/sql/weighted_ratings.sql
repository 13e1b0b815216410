-- uses: harmonize_tv
SELECT 'tv_ratings' AS feed, * FROM harmonize_tv
