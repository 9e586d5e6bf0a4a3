-- The measures, and the rank on each within the cohort.
-- needs: cohort_totals
SELECT *,
       (rank() OVER (PARTITION BY cohort ORDER BY COLUMNS(['l', 'tov', 'blka', 'pf']) NULLS LAST))::INT AS "\0_rank",
       (rank() OVER (PARTITION BY cohort ORDER BY COLUMNS([
           'gp', 'w', 'w_pct', 'min', 'fgm', 'fga', 'fg_pct', 'fg3m', 'fg3a', 'fg3_pct', 'ftm', 'fta', 'ft_pct',
           'oreb', 'dreb', 'reb', 'ast', 'stl', 'blk', 'pfd', 'pts', 'plus_minus', 'fantasy_pts', 'dd2', 'td3'
       ]) DESC NULLS LAST))::INT AS "\0_rank"
FROM cohort_totals
