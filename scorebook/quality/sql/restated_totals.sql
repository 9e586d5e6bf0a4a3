-- needs: march_lines
WITH known_then AS (
    SELECT * FROM game_log WHERE published_at::DATE <= DATE '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
), reported AS (
    SELECT player_id, count(*) AS reported_gp, sum(pts) AS reported_pts FROM known_then
    WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'
    GROUP BY player_id
), restated AS (
    SELECT player_id, count(*) AS gp, sum(pts) AS pts FROM march_lines GROUP BY player_id
), compared AS (
    SELECT player_id, coalesce(COLUMNS('(gp|pts)$'), 0)::BIGINT FROM reported FULL JOIN restated USING (player_id)
)
SELECT * FROM compared WHERE (reported_gp, reported_pts) <> (gp, pts)
