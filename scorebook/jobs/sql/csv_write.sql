-- needs: player_metadata
SELECT * FROM player_metadata
