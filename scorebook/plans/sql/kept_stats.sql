-- Each player's last record in each stats extract, with a cohort per extract.
-- needs: typed_stats
SELECT *, run_date AS cohort FROM typed_stats WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, player_id ORDER BY row_id DESC) = 1
