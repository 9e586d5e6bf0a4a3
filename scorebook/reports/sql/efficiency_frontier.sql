-- needs: profiled_stats
SELECT player_id, "position", player_name, pts_per_game, pts_per_shot
FROM profiled_stats WHERE gp >= 10 AND pts_per_game IS NOT NULL AND pts_per_shot IS NOT NULL
QUALIFY coalesce(pts_per_shot > max(pts_per_shot) OVER (
    PARTITION BY "position" ORDER BY pts_per_game DESC, pts_per_shot DESC
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
), true)
