-- The home team's lead after each play of a listed game.
-- needs: current_plays
WITH scored AS (
    SELECT game_id, play_number, period, elapsed_secs, if(team_id = home_team_id, coalesce(pts, 0), 0)::BIGINT AS home,
           if(team_id = away_team_id AND team_id != home_team_id, coalesce(pts, 0), 0)::BIGINT AS away
    FROM current_plays JOIN games USING (game_id)
)
SELECT *, (sum(home - away) OVER (PARTITION BY game_id ORDER BY play_number))::BIGINT AS margin FROM scored
