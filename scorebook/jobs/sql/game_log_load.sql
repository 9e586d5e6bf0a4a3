-- needs: current_lines
SELECT season, date_trunc('month', game_date)::DATE AS game_month, count(*) AS line_count,
       count(*) FILTER (revision > 1) AS corrected_lines, count(DISTINCT player_id) AS player_count,
       coalesce(sum(pts), 0)::BIGINT AS pts
FROM current_lines GROUP BY ALL
