-- uses: loaded_input
SELECT * FROM loaded_input WHERE channel_code IN ('cbrx', 'nbrx_old')
