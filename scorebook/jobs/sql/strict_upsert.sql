-- needs: loaded_stats
SELECT player_id, player_name, gp, pts, pts_per_game, pts_per_game_rank, ingestion_date
FROM loaded_stats
WHERE run_date IN (SELECT run_date FROM typed_stats GROUP BY run_date HAVING count(*) = count(DISTINCT player_id))
QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id)
