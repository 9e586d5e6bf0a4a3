-- needs: current_lines
WITH scopes AS (
    SELECT CASE WHEN way & 1 > 0 THEN '2024-25' END AS season,
           CASE WHEN way & 2 > 0 THEN 'Regular Season' END AS season_type,
           CASE WHEN way & 4 > 0 THEN DATE '2025-03-01' END AS date_to
    FROM range(8) AS ways(way)
)
SELECT scopes.*, count(line_id) AS line_count,
       count(DISTINCT game_id) AS game_count, count(DISTINCT player_id) AS player_count
FROM scopes LEFT JOIN current_lines AS line
  ON coalesce(line.season = scopes.season, true)
 AND coalesce(line.season_type = scopes.season_type, true)
 AND coalesce(line.game_date <= scopes.date_to, true)
GROUP BY ALL
