WITH delays AS (
    SELECT season, revision > 1 AS is_correction, (published_at::DATE - game_date)::INT AS days_late,
           count(DISTINCT (line_id, revision)) AS deliveries
    FROM game_log GROUP BY ALL
)
SELECT *, sum(deliveries) OVER (kind ORDER BY days_late) / sum(deliveries) OVER kind AS share_by_then
FROM delays WINDOW kind AS (PARTITION BY season, is_correction)
