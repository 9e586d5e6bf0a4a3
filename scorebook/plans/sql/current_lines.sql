-- Each box-score line once, at its highest revision.
SELECT * FROM game_log
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
