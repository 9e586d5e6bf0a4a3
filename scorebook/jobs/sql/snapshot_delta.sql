-- needs: read_as_of
WITH april AS (
    SELECT player_id, pts FROM loaded_stats WHERE run_date <= DATE '2025-04-30'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id)
)
SELECT player_id, player_name, march.pts AS pts_march, april.pts AS pts_april,
       april.pts::BIGINT - march.pts AS new_pts_scored
FROM read_as_of AS march JOIN april USING (player_id)
