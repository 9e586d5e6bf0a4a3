-- The rows written by the stats loads up to the March report.
-- needs: loaded_stats
SELECT * FROM loaded_stats WHERE run_date <= DATE '2025-03-01'
