-- needs: season_lines as cohort_lines, cohort_totals
SELECT unnest(cohort), * EXCLUDE (cohort) FROM cohort_totals
