-- needs: profiled_stats
SELECT player_id, player_name, country, gp, pts_per_game FROM profiled_stats WHERE gp >= 10 AND country <> 'Velmora'
