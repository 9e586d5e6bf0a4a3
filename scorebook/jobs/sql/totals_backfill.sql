-- needs: current_lines
WITH totals AS (
    SELECT day::DATE AS date_to, player_id, count(*) AS gp, coalesce(sum(pts), 0)::BIGINT AS pts
    FROM current_lines
    JOIN generate_series(DATE '2024-10-01', DATE '2025-04-30', INTERVAL 1 DAY) AS days(day) ON game_date <= day
    WHERE season = '2024-25' AND season_type = 'Regular Season'
    GROUP BY ALL
)
SELECT *, (20 * pts + sign(pts) * gp) // (2 * gp) / 10 AS pts_per_game,
       (rank() OVER (PARTITION BY date_to ORDER BY pts_per_game DESC))::INT AS pts_per_game_rank
FROM totals
