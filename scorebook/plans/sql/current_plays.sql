-- Each play once, at its highest revision.
SELECT * FROM plays
QUALIFY row_number() OVER (PARTITION BY game_id, play_number ORDER BY revision DESC) = 1
