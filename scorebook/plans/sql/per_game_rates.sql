-- needs: loaded_stats
SELECT run_date, player_id, gp, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game,
       blk_per_game, min_per_game
FROM loaded_stats
