-- needs: profiled_stats
WITH metrics AS (
    SELECT player_id, metric, amount
    FROM (SELECT * FROM profiled_stats UNION ALL BY NAME SELECT NULL AS player_id)
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (
        age, height_cm, weight_kg, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game,
        blk_per_game, min_per_game, pts_per_shot
    ))
)
SELECT a.metric AS metric_a, b.metric AS metric_b, count(a.amount + b.amount) AS player_count,
       CASE WHEN isfinite(corr(a.amount, b.amount)) THEN corr(a.amount, b.amount) END AS correlation
FROM metrics AS a JOIN metrics AS b ON a.player_id IS NOT DISTINCT FROM b.player_id AND a.metric < b.metric
GROUP BY ALL
