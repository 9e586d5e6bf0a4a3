-- needs: current_lines
WITH seasons AS (
    SELECT player_id, TRY_CAST(regexp_extract(season, '^\d{4}') AS INT) AS start_year,
           coalesce(sum(pts), 0) / count(*) AS rate, floor(max(age) FILTER (age BETWEEN 0 AND 100))::INT AS age
    FROM current_lines WHERE NOT is_guest AND season_type = 'Regular Season'
    GROUP BY player_id, season HAVING count(*) >= 10
)
SELECT earlier.age, count(*) AS pair_count, count(*) FILTER (later.rate > earlier.rate) AS improved,
       avg(earlier.rate) AS mean_before, avg(later.rate) AS mean_after
FROM seasons AS earlier JOIN seasons AS later
  ON later.player_id = earlier.player_id AND later.start_year = earlier.start_year + 1
WHERE earlier.age IS NOT NULL GROUP BY ALL
