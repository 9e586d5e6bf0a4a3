-- needs: loaded_stats
SELECT run_date, player_id, tov_per_game, tov_per_game_rank FROM loaded_stats
