-- needs: loaded_stats
SELECT now.player_id, now.run_date, previous.run_date AS previous_date, now.gp::BIGINT - previous.gp AS new_games,
       now.pts::BIGINT - previous.pts AS new_pts, now.pts_per_game_rank,
       previous.pts_per_game_rank - now.pts_per_game_rank AS places_gained
FROM loaded_stats AS now ASOF JOIN loaded_stats AS previous
  ON now.player_id = previous.player_id AND now.season = previous.season AND now.run_date > previous.run_date
