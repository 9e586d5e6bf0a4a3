-- needs: logged_possessions
WITH teams AS (
    SELECT game_id, team_id, count(*) AS possessions, sum(pts)::BIGINT AS pts, sum(turnovers)::BIGINT AS turnovers,
           sum(offensive_rebounds)::BIGINT AS offensive_rebounds,
           sum(if(offensive_rebounds > 0, pts, 0))::BIGINT AS second_chance_pts
    FROM logged_possessions GROUP BY game_id, team_id
)
SELECT *, 100 * pts / possessions AS offensive_rating,
       100 * (sum(pts) OVER game - pts) / nullif(sum(possessions) OVER game - possessions, 0) AS defensive_rating,
       turnovers / possessions AS turnover_rate
FROM teams WINDOW game AS (PARTITION BY game_id)
