-- needs: kept_stats
SELECT version_date, player_id, player_name, pts, run_date AS ingestion_date
FROM (SELECT DISTINCT run_date AS version_date FROM raw_stats) JOIN kept_stats ON run_date <= version_date
QUALIFY run_date = max(run_date) OVER (PARTITION BY version_date, player_id) AND player_name = 'Tavi Orrendal'
