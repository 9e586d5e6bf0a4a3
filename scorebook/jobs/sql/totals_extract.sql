-- needs: march_lines as cohort_lines, ranked_totals
SELECT player_id, player_name, nickname, team_id, team_abbreviation, age, gp, w, l, w_pct, "min", fg_pct, fg3_pct,
       ft_pct, reb, ast, tov, stl, blk, blka, pf, pts, fantasy_pts, dd2, td3, gp_rank, l_rank, min_rank, fg3_pct_rank,
       tov_rank, blka_rank, pf_rank, pts_rank, fantasy_pts_rank, dd2_rank
FROM ranked_totals
