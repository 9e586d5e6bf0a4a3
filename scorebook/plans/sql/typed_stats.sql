-- Every archived stats record with its 64 values typed.
WITH numbers AS (
    SELECT row_id, run_date, season,
           nullif(COLUMNS('^(player_name|nickname|team_abbreviation)$'), ''),
           TRY_CAST(regexp_extract(COLUMNS('^(player_id|team_id)$'),
               '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS BIGINT),
           TRY_CAST(regexp_extract(
               COLUMNS('^(gp|w|l|fg3?[ma]|ft[ma]|[od]?reb|ast|tov|stl|blka?|pfd?|pts|plus_minus|dd2|td3|.*_rank)$'),
               '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT),
           TRY_CAST(regexp_extract(COLUMNS('^(age|min|fantasy_pts|.*_pct)$'),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE)
    FROM raw_stats
)
SELECT * EXCLUDE (age, "min", fantasy_pts, w_pct, fg_pct, fg3_pct, ft_pct),
       nullif(nullif(COLUMNS('^(age|min|fantasy_pts|.*_pct)$'), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM numbers
