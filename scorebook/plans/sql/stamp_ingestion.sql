-- needs: player_stats
SELECT player_id, ingestion_date FROM player_stats
