-- The stats table after all loads.
-- needs: loaded_stats
SELECT * FROM loaded_stats QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id)
