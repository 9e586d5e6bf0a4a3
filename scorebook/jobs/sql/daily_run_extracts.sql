-- The extracts of two daily runs, as the load types them.
-- needs: daily_run_lines as cohort_lines, ranked_totals
SELECT cohort, cohort AS run_date, player_id, team_id, CASE WHEN isfinite(age) THEN age END AS age,
       nullif(COLUMNS('^(player_name|nickname|team_abbreviation)$'), ''),
       TRY_CAST(COLUMNS('^(gp|fga|reb|ast|tov|stl|blk|pts)$') AS INT), "min", fg_pct, fantasy_pts, pts_rank
FROM ranked_totals
