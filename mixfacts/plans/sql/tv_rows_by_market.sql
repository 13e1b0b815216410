-- uses: readable_airings
SELECT * EXCLUDE (market), market FROM readable_airings
