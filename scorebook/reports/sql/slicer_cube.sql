-- needs: profiled_stats
SELECT *, CASE WHEN gp > 0 THEN pts / gp END AS pts_per_game
FROM (
    SELECT grouping(team_id, country, "position")::INT AS slice_level, team_id, country, "position",
           count(*) AS player_count, coalesce(sum(gp), 0)::BIGINT AS gp, coalesce(sum(pts), 0)::BIGINT AS pts,
           coalesce(sum(reb), 0)::BIGINT AS reb, coalesce(sum(ast), 0)::BIGINT AS ast
    FROM profiled_stats GROUP BY CUBE (team_id, country, "position") HAVING count(*) > 0
)
