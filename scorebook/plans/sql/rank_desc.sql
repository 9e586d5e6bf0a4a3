-- needs: loaded_stats
SELECT run_date, player_id,
       pts_per_game, reb_per_game, ast_per_game, stl_per_game, blk_per_game, min_per_game, pts_per_shot,
       pts_per_game_rank, reb_per_game_rank, ast_per_game_rank, stl_per_game_rank, blk_per_game_rank,
       min_per_game_rank, pts_per_shot_rank
FROM loaded_stats
