-- needs: kept_stats
WITH withdrawn AS (
    SELECT * FROM kept_stats WHERE run_date = (SELECT max(run_date) FROM raw_stats)
), restored AS (
    SELECT * FROM kept_stats WHERE run_date < (SELECT max(run_date) FROM raw_stats)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id)
)
SELECT player_id, if(restored.run_date IS NULL, 'removed', 'restored') AS outcome,
       withdrawn.gp AS withdrawn_gp, withdrawn.pts AS withdrawn_pts,
       restored.gp, restored.pts, restored.run_date AS ingestion_date
FROM withdrawn LEFT JOIN restored USING (player_id)
