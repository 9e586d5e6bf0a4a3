-- The summary columns of each player's newest row in the table written_rows.
SELECT player_id, player_name, nickname, team_id, team_abbreviation, age, gp, "min", fga, fg_pct, reb, ast, tov, stl,
       blk, pts, fantasy_pts, ingestion_date, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game,
       blk_per_game, min_per_game, pts_rank, pts_per_game_rank, reb_per_game_rank, ast_per_game_rank,
       tov_per_game_rank, stl_per_game_rank, blk_per_game_rank, min_per_game_rank, pts_per_shot, pts_per_shot_rank
FROM written_rows
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY player_id)
