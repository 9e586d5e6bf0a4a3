-- needs: daily_run_extracts as cohort_stats, ranked_rates as written_rows, latest_summary
SELECT * FROM latest_summary
