-- The lines of two daily runs, with the run date as the cohort.
-- needs: current_lines
SELECT * FROM current_lines
JOIN (VALUES ('2023-24', DATE '2024-04-15'), ('2024-25', DATE '2025-03-01')) AS runs(season, cohort) USING (season)
WHERE season_type = 'Regular Season' AND game_date <= cohort
