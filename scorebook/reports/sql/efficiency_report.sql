-- needs: profiled_stats
SELECT player_id, player_name, "position", pts, fga, fg_pct, fg3a, fg3_pct, fta, ft_pct, pts_per_shot,
       sum(pts) OVER () / sum(fga) FILTER (pts IS NOT NULL) OVER () AS overall_pts_per_shot
FROM profiled_stats WHERE fga > 0
