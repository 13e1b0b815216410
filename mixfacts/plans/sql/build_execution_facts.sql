-- uses: stamped_activity
SELECT * REPLACE (
    if(internal_touchpoint_code = 'prescriptions', round_even(value, 0) + 0.0, value) AS value
)
FROM stamped_activity
