-- The regular-season lines, with a cohort per season and league.
-- needs: current_lines
SELECT *, {season: season, league_id: league_id} AS cohort FROM current_lines WHERE season_type = 'Regular Season'
