-- needs: current_lines
WITH moves AS (
    SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, line_id) AS last_team_id
    FROM current_lines WHERE NOT is_guest
), numbered AS (
    SELECT *, count(*) FILTER (team_id IS DISTINCT FROM last_team_id)
                  OVER (PARTITION BY player_id ORDER BY game_date, line_id) AS stint
    FROM moves
)
SELECT player_id, stint::INT AS stint_number, team_id,
       first(last_team_id ORDER BY game_date, line_id) AS previous_team_id, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS gp, coalesce(sum(pts), 0)::BIGINT AS pts
FROM numbered GROUP BY player_id, stint, team_id
