-- needs: current_lines
SELECT *, (20 * pts + sign(pts) * gp) // (2 * gp) / 10 AS pts_per_game
FROM (
    SELECT season, season_type, player_id, count(*) AS gp, coalesce(sum(pts), 0)::BIGINT AS pts,
           coalesce(sum(reb), 0)::BIGINT AS reb, coalesce(sum(ast), 0)::BIGINT AS ast
    FROM current_lines GROUP BY ALL
)
