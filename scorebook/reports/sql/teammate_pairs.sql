-- needs: current_lines
WITH appearances AS (
    SELECT game_id, team_id, player_id, coalesce(sum(pts), 0) AS pts, bool_or(won) AS won
    FROM current_lines WHERE NOT is_guest GROUP BY ALL
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS shared_games,
       count(*) FILTER (a.won AND b.won) AS shared_wins, sum(a.pts + b.pts)::BIGINT AS combined_pts
FROM appearances AS a JOIN appearances AS b USING (game_id, team_id)
WHERE a.player_id < b.player_id GROUP BY ALL HAVING count(*) >= 10
