-- The profile table after all loads.
-- needs: loaded_profiles
SELECT * FROM loaded_profiles QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY player_id)
