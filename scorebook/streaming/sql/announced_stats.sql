-- The rows written by the loads of the stats extracts that a notice announces.
-- needs: loaded_stats, routed_notices
SELECT * FROM loaded_stats WHERE run_date IN (SELECT run_date FROM routed_notices WHERE dataset = 'stats')
