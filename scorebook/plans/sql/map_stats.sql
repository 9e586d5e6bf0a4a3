-- needs: typed_stats
SELECT row_id, run_date, player_id, player_name, nickname, team_id, team_abbreviation, age,
       gp, w, l, w_pct, "min", fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb,
       ast, tov, stl, blk, blka, pf, pfd, pts, plus_minus, fantasy_pts, dd2, td3
FROM typed_stats
