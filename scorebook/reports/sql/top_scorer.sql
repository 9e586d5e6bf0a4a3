-- needs: profiled_stats
SELECT player_name, pts_per_game, country FROM profiled_stats QUALIFY pts_per_game = max(pts_per_game) OVER ()
