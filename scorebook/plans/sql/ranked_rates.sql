-- The table cohort_stats with its eight rates and their ranks within the cohort.
-- A quotient is rounded as the decimal that it prints as, so that 23/40 gives 0.58.
WITH rated AS (
    SELECT *, run_date AS ingestion_date,
           CASE WHEN gp > 0 THEN
               round((COLUMNS('^(?:pts|reb|ast|tov|stl|blk|min)$') / gp)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
           END AS "\0_per_game",
           CASE WHEN fga > 0 THEN round((pts / fga)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS pts_per_shot
    FROM cohort_stats
)
SELECT *,
       (rank() OVER (PARTITION BY cohort ORDER BY tov_per_game NULLS FIRST))::INT AS tov_per_game_rank,
       (rank() OVER (
           PARTITION BY cohort ORDER BY COLUMNS('^(?:pts|reb|ast|stl|blk|min)_per_.*$') DESC NULLS LAST
       ))::INT AS "\0_rank"
FROM rated
