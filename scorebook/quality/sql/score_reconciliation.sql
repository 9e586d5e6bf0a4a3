-- needs: current_lines
WITH box AS (
    SELECT game_id, team_id, count(*) AS line_count, coalesce(sum(pts), 0)::BIGINT AS box_pts
    FROM current_lines GROUP BY ALL
), official AS (
    SELECT game_id, home_team_id AS team_id, home_pts AS official_pts FROM games
    UNION ALL
    SELECT game_id, away_team_id, away_pts FROM games WHERE away_team_id <> home_team_id
)
SELECT game_id, team_id,
       CASE WHEN official_pts IS NULL THEN 'no_result'
            WHEN box_pts IS NULL THEN 'no_lines' ELSE 'mismatch' END AS problem,
       coalesce(line_count, 0) AS line_count, box_pts, official_pts
FROM box FULL JOIN official USING (game_id, team_id) WHERE box_pts IS DISTINCT FROM official_pts
