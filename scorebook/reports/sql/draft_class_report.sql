-- needs: profiled_stats
SELECT draft_year,
       CASE WHEN draft_number BETWEEN 1 AND 30 THEN 'first_round'
            WHEN draft_number > 30 THEN 'later' ELSE 'none' END AS pick_band,
       count(*) AS player_count, coalesce(sum(gp), 0)::BIGINT AS gp, coalesce(sum(pts), 0)::BIGINT AS pts,
       CASE WHEN sum(gp) > 0 THEN coalesce(sum(pts), 0) / sum(gp) END AS pts_per_game,
       avg(height_cm) AS mean_height_cm,
       first(player_id ORDER BY pts_per_game DESC, player_id) FILTER (pts_per_game IS NOT NULL) AS best_player_id
FROM profiled_stats WHERE has_profile GROUP BY draft_year, pick_band
