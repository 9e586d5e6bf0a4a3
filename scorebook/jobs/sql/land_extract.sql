SELECT dataset, run_date, count(*) AS record_count, count(*) FILTER (coalesce(player_id, '') = '') AS empty_ids,
       run_date = max(run_date) OVER (PARTITION BY dataset) AS is_current
FROM (
    SELECT 'stats' AS dataset, run_date, player_id FROM raw_stats
    UNION ALL
    SELECT 'metadata', run_date, player_id FROM raw_metadata
)
GROUP BY dataset, run_date
