-- needs: typed_stats
WITH raw AS (
    SELECT * FROM raw_stats UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (
        COLUMNS(* EXCLUDE (row_id, run_date, season, player_name, nickname, team_abbreviation))
    ))
), typed AS (
    SELECT row_id, column_name, understood FROM typed_stats UNPIVOT (understood FOR column_name IN (
        COLUMNS(* EXCLUDE (row_id, run_date, season, player_name, nickname, team_abbreviation))
    ))
)
SELECT run_date, column_name, count(*) AS row_count, count(*) FILTER (coalesce(delivered, '') = '') AS empty_values,
       count(*) FILTER (delivered <> '' AND understood IS NULL) AS failed_values,
       min(row_id) FILTER (delivered <> '' AND understood IS NULL) AS first_failed_row
FROM raw LEFT JOIN typed USING (row_id, column_name) GROUP BY ALL
