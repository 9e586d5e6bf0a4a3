-- needs: loaded_stats, loaded_profiles
SELECT stats.player_id, run_date, pts_per_game, profile.ingestion_date AS profile_date, team_name, "position", country
FROM loaded_stats AS stats ASOF LEFT JOIN loaded_profiles AS profile
  ON stats.player_id = profile.player_id AND run_date >= profile.ingestion_date
