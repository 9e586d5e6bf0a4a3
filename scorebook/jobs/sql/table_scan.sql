-- needs: player_stats
SELECT player_id, player_name, team_abbreviation, gp, pts, pts_per_game, ingestion_date FROM player_stats
