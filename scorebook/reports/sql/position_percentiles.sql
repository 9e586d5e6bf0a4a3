-- needs: profiled_stats
WITH grouped AS (
    SELECT *, if(main IN ('guard', 'forward', 'center'), main, 'unknown') AS position_group
    FROM (SELECT *, lower(trim(split_part("position", '-', 1), ' ')) AS main FROM profiled_stats)
)
SELECT player_id, position_group,
       if(pts_per_game IS NULL, NULL,
          cume_dist() OVER (PARTITION BY position_group, pts_per_game IS NULL ORDER BY pts_per_game)) AS pts_percentile,
       if(reb_per_game IS NULL, NULL,
          cume_dist() OVER (PARTITION BY position_group, reb_per_game IS NULL ORDER BY reb_per_game)) AS reb_percentile,
       if(ast_per_game IS NULL, NULL,
          cume_dist() OVER (PARTITION BY position_group, ast_per_game IS NULL ORDER BY ast_per_game)) AS ast_percentile
FROM grouped
