-- uses: calibrated_regional_sales
SELECT * EXCLUDE (feed) REPLACE (
    if(contains(channel_code, 'nbrx'), round_even(value, 0) + 0.0, value) AS value,
    if(contains(channel_code, 'nbrx'), round_even(volume, 0) + 0.0, volume) AS volume
)
FROM calibrated_regional_sales
