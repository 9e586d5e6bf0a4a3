-- needs: typed_stats
WITH loads AS (
    SELECT run_date, count(*) AS raw_rows, count(*) - count(player_id) AS null_key_rows,
           count(player_id) - count(DISTINCT player_id) AS repeated_rows,
           count(DISTINCT player_id) FILTER (run_date = first_seen) AS inserted,
           count(DISTINCT player_id) FILTER (run_date > first_seen) AS updated
    FROM (SELECT *, min(run_date) OVER (PARTITION BY player_id) AS first_seen FROM typed_stats)
    GROUP BY run_date
)
SELECT *, (sum(inserted) OVER so_far - inserted - updated)::BIGINT AS untouched,
       (sum(inserted) OVER so_far)::BIGINT AS table_rows
FROM loads WINDOW so_far AS (ORDER BY run_date)
