-- The 29 measures per cohort and player, from the table cohort_lines.
WITH sums AS (
    SELECT cohort, player_id, count(*) AS gp,
           count(*) FILTER (won) AS w, count(*) FILTER (NOT won) AS l,
           coalesce(sum(COLUMNS('^(secs|fg3?[ma]|ft[ma]|[od]?reb|ast|tov|stl|blka?|pfd?|pts|plus_minus)$')), 0)::BIGINT,
           count(*) FILTER (tens >= 2) AS dd2, count(*) FILTER (tens >= 3) AS td3
    FROM (SELECT *, len([n FOR n IN [pts, reb, ast, stl, blk] IF n >= 10]) AS tens FROM cohort_lines)
    GROUP BY cohort, player_id
), latest AS (
    SELECT cohort, player_id, player_name, nickname, team_id, team_abbreviation, age FROM cohort_lines
    QUALIFY row_number() OVER (PARTITION BY cohort, player_id ORDER BY game_date DESC, line_id DESC) = 1
)
SELECT latest.*, gp, w, l, (2000 * w + gp) // (2 * gp) / 1000 AS w_pct, secs / 60 AS "min",
       fgm, fga, CASE WHEN fga > 0 THEN (2000 * fgm + sign(fgm) * fga) // (2 * fga) / 1000 END AS fg_pct,
       fg3m, fg3a, CASE WHEN fg3a > 0 THEN (2000 * fg3m + sign(fg3m) * fg3a) // (2 * fg3a) / 1000 END AS fg3_pct,
       ftm, fta, CASE WHEN fta > 0 THEN (2000 * ftm + sign(ftm) * fta) // (2 * fta) / 1000 END AS ft_pct,
       oreb, dreb, reb, ast, tov, stl, blk, blka, pf, pfd, pts, plus_minus,
       (pts + 1.5 * (reb + ast) + 2 * (stl + blk) - tov)::DOUBLE AS fantasy_pts, dd2, td3
FROM sums JOIN latest USING (cohort, player_id)
