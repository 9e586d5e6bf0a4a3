-- needs: loaded_stats
SELECT run_date, player_id, pts, fga, pts_per_shot FROM loaded_stats
