-- needs: snapshot_delta, loaded_profiles
WITH march_profiles AS (
    SELECT player_id, country FROM loaded_profiles WHERE ingestion_date <= DATE '2025-03-01'
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY player_id)
)
SELECT country, count(*) AS player_count, sum(pts_march)::BIGINT AS pts_march, sum(pts_april)::BIGINT AS pts_april,
       sum(delta.new_pts_scored)::BIGINT AS new_pts_scored
FROM snapshot_delta AS delta JOIN read_as_of USING (player_id) LEFT JOIN march_profiles USING (player_id)
WHERE gp >= 10 AND delta.new_pts_scored IS NOT NULL
GROUP BY country
