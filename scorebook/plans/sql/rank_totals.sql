-- needs: league_lines as cohort_lines, ranked_totals
SELECT cohort.season, cohort.league_id, player_id,
       gp_rank, w_rank, l_rank, w_pct_rank, min_rank, fgm_rank, fga_rank, fg_pct_rank, fg3m_rank, fg3a_rank,
       fg3_pct_rank, ftm_rank, fta_rank, ft_pct_rank, oreb_rank, dreb_rank, reb_rank, ast_rank, tov_rank, stl_rank,
       blk_rank, blka_rank, pf_rank, pfd_rank, pts_rank, plus_minus_rank, fantasy_pts_rank, dd2_rank, td3_rank
FROM ranked_totals
