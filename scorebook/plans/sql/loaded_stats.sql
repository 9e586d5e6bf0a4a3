-- The row that each stats load writes for each player.
-- needs: kept_stats as cohort_stats, ranked_rates
SELECT * FROM ranked_rates
