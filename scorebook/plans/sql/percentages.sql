-- needs: career_lines as cohort_lines, cohort_totals
SELECT player_id, gp, w_pct, fg_pct, fg3_pct, ft_pct FROM cohort_totals
