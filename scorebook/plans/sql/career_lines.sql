-- All lines, as one cohort.
-- needs: current_lines
SELECT *, 'career' AS cohort FROM current_lines
