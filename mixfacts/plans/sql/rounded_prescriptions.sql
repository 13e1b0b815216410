-- uses: stacked_activity
SELECT * REPLACE (round_even(value, 0) + 0.0 AS value), stacked_activity.value AS unrounded
FROM stacked_activity
WHERE internal_touchpoint_code = 'prescriptions'
