-- All lines, with a cohort per season and season type.
-- needs: current_lines
SELECT *, {season: season, season_type: season_type} AS cohort FROM current_lines
