-- needs: profiled_stats
SELECT player_id, player_name, team_abbreviation, gp, pts, pts_per_game, team_name, "position", country,
       height_cm, weight_kg, birthdate, draft_year, draft_number, has_profile
FROM profiled_stats
