-- needs: current_lines
SELECT line_id, league_id, game_date, player_id, player_name, pts FROM current_lines WHERE NOT is_guest
QUALIFY pts = max(pts) OVER (PARTITION BY league_id, game_date)
