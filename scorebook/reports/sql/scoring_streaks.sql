-- needs: current_lines
SELECT first(line_id ORDER BY game_date, line_id) AS first_line_id, player_id, season, min(game_date) AS start_date,
       max(game_date) AS end_date, count(*) AS game_count, sum(pts)::BIGINT AS pts
FROM (
    SELECT *, count(*) FILTER (coalesce(pts, 0) < 20)
                  OVER (PARTITION BY player_id, season ORDER BY game_date, line_id) AS cold_games
    FROM current_lines
)
WHERE pts >= 20 GROUP BY player_id, season, cold_games HAVING count(*) >= 3
