-- needs: current_lines
WITH rested AS (
    SELECT *, game_date - max(game_date) OVER (
        PARTITION BY player_id, season ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS gap
    FROM current_lines
)
SELECT player_id, CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' ELSE 'unknown' END AS venue,
       CASE WHEN gap IS NULL THEN 'first' WHEN gap <= 3 THEN 'short' WHEN gap <= 7 THEN 'normal' ELSE 'long' END
           AS rest_band,
       count(*) AS gp, count(*) FILTER (won) AS w, coalesce(sum(pts), 0)::BIGINT AS pts,
       coalesce(sum(pts), 0) / count(*) AS pts_per_game
FROM rested LEFT JOIN games USING (game_id) GROUP BY ALL
