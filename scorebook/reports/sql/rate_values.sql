-- One row per player and rate that is not null.
-- needs: player_stats
SELECT player_id, player_name, team_abbreviation, metric, amount
FROM player_stats UNPIVOT (amount FOR metric IN (
    pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game, pts_per_shot
))
