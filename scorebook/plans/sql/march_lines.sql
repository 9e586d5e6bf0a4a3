-- The lines of the March report, as one cohort.
-- needs: current_lines
SELECT *, DATE '2025-03-01' AS cohort FROM current_lines
WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'
