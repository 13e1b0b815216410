-- uses: digital_by_audience
SELECT * FROM digital_by_audience WHERE unit IN ('impressions', 'clicks')
