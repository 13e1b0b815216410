-- uses: rekeyed_map_rows
SELECT DISTINCT * FROM rekeyed_map_rows
