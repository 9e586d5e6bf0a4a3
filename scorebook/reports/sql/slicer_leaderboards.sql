-- needs: profiled_stats
SELECT slicer, player_id, slice_value,
       (rank() OVER (PARTITION BY slicer, slice_value ORDER BY pts_per_game DESC))::INT AS place,
       player_name, pts_per_game
FROM (SELECT *, team_id::VARCHAR AS team FROM profiled_stats WHERE pts_per_game IS NOT NULL)
UNPIVOT (slice_value FOR slicer IN (team, country, "position"))
QUALIFY place <= 3
