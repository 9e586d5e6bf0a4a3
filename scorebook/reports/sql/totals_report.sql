-- needs: profiled_stats
SELECT player_id, player_name, team_abbreviation, "position", country, gp, "min", pts, reb, ast, tov, stl, blk,
       pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game
FROM profiled_stats
