-- needs: kept_stats
SELECT now.player_id, now.run_date, now.season, now.gp, earlier.gp AS earlier_gp, earlier.run_date AS earlier_date,
       now.run_date = (SELECT max(run_date) FROM kept_stats WHERE player_id = now.player_id) AS still_current
FROM kept_stats AS now JOIN kept_stats AS earlier USING (player_id, season)
WHERE earlier.run_date < now.run_date AND earlier.gp > now.gp
QUALIFY row_number() OVER (PARTITION BY now.row_id ORDER BY earlier.gp DESC, earlier.run_date DESC) = 1
