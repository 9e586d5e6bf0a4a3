-- The stats table with each player's profile, if there is one.
-- needs: player_stats, player_metadata
SELECT stats.*, profile.* EXCLUDE (player_id, player_name, ingestion_date), profile.player_id IS NOT NULL AS has_profile
FROM player_stats AS stats LEFT JOIN player_metadata AS profile ON stats.player_id = profile.player_id
