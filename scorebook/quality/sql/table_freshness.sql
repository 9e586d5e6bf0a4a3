-- needs: player_stats, player_metadata
SELECT table_name, ingestion_date, count(*) AS row_count, count(*) / sum(count(*)) OVER whole AS row_share,
       (max(ingestion_date) OVER whole - ingestion_date)::INT AS days_behind,
       days_behind > if(table_name = 'player_stats', 1, 7) AS is_stale
FROM (
    SELECT 'player_stats' AS table_name, ingestion_date FROM player_stats
    UNION ALL
    SELECT 'player_metadata', ingestion_date FROM player_metadata
)
GROUP BY table_name, ingestion_date
WINDOW whole AS (PARTITION BY table_name)
