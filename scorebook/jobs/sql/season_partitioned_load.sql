-- needs: kept_stats_by_season as cohort_stats, ranked_rates
SELECT season, player_id, player_name, nickname, team_id, team_abbreviation, age, gp, "min", fga, fg_pct, reb, ast, tov,
       stl, blk, pts, fantasy_pts, ingestion_date, pts_per_game, reb_per_game, ast_per_game, tov_per_game,
       stl_per_game, blk_per_game, min_per_game, pts_rank, pts_per_game_rank, reb_per_game_rank, ast_per_game_rank,
       tov_per_game_rank, stl_per_game_rank, blk_per_game_rank, min_per_game_rank, pts_per_shot, pts_per_shot_rank
FROM ranked_rates
QUALIFY run_date = max(run_date) OVER (PARTITION BY season, player_id)
