-- needs: loaded_profiles, routed_notices
SELECT * FROM loaded_profiles
WHERE ingestion_date IN (SELECT run_date FROM routed_notices WHERE dataset = 'metadata')
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY player_id)
