-- Each player's last record per extract and season, with a cohort for each.
-- needs: typed_stats
SELECT *, (run_date, season) AS cohort FROM typed_stats WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, season, player_id ORDER BY row_id DESC) = 1
