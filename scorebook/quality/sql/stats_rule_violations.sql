-- needs: typed_stats
WITH judged AS (
    SELECT row_id, run_date, player_id,
           w::BIGINT + l <> gp AS record, oreb::BIGINT + dreb <> reb AS rebounds,
           2 * fgm::BIGINT + fg3m + ftm <> pts AS points,
           fgm > fga OR fg3m > fg3a OR ftm > fta AS made_over_attempted,
           list_min([gp, "min", pts, reb, ast, tov, stl, blk]) < 0 AS negative,
           list_bool_or([share NOT BETWEEN 0 AND 1 FOR share IN [w_pct, fg_pct, fg3_pct, ft_pct]]) AS percentage
    FROM typed_stats
)
SELECT row_id, rule_name, run_date, player_id
FROM judged UNPIVOT (broken FOR rule_name IN (record, rebounds, points, made_over_attempted, negative, percentage))
WHERE broken
