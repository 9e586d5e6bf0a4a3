-- needs: current_lines
SELECT line_id, player_id, game_date, row_number() OVER career AS career_game,
       coalesce(sum(pts) OVER career, 0)::BIGINT AS career_pts, coalesce(sum(reb) OVER career, 0)::BIGINT AS career_reb,
       coalesce(sum(ast) OVER career, 0)::BIGINT AS career_ast,
       coalesce(pts > max(pts) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), pts IS NOT NULL)
           AS is_career_high
FROM current_lines WINDOW career AS (PARTITION BY player_id ORDER BY game_date, line_id)
