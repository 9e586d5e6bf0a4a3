-- needs: career_lines as cohort_lines, cohort_totals
SELECT player_id, gp, dd2, td3 FROM cohort_totals
