-- needs: current_lines
WITH months AS (
    SELECT player_id, date_trunc('month', game_date)::DATE AS game_month, count(*) AS gp,
           coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(fga), 0)::BIGINT AS fga
    FROM current_lines GROUP BY ALL
)
SELECT this.*, this.pts / this.gp AS pts_per_game, CASE WHEN this.fga > 0 THEN this.pts / this.fga END AS pts_per_shot,
       this.pts / this.gp - previous.pts / previous.gp AS pts_per_game_change
FROM months AS this LEFT JOIN months AS previous
  ON this.player_id = previous.player_id AND this.game_month = previous.game_month + INTERVAL 1 MONTH
