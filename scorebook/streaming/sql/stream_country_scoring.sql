-- needs: current_lines, player_metadata
SELECT date_trunc('week', game_date)::DATE AS week_start, country, count(*) AS line_count,
       count(DISTINCT player_id) AS player_count, coalesce(sum(pts), 0)::BIGINT AS pts
FROM current_lines LEFT JOIN player_metadata USING (player_id) GROUP BY ALL
