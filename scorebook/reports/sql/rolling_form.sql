-- needs: current_lines
SELECT line_id, player_id, season, game_date,
       avg(pts) OVER (PARTITION BY player_id, season ORDER BY game_date, line_id ROWS 4 PRECEDING) AS last5_pts,
       count(*) OVER recent AS games_30d, coalesce(sum(pts) OVER recent, 0)::BIGINT AS pts_30d
FROM current_lines
WINDOW recent AS (PARTITION BY player_id, season ORDER BY game_date RANGE INTERVAL 29 DAYS PRECEDING)
