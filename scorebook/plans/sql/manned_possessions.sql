-- The possessions at whose end both teams' five players are known.
-- needs: logged_possessions
WITH lineups AS (SELECT * FROM current_plays WHERE action = 'lineup'), sides AS (
    SELECT own.season, own.pts,
           arg_max({team_id: lineups.team_id, players: list_sort(on_court)}, play_number)
               FILTER (lineups.team_id = own.team_id) AS attack,
           arg_max({team_id: lineups.team_id, players: list_sort(on_court)}, play_number)
               FILTER (lineups.team_id != own.team_id) AS defence
    FROM logged_possessions AS own JOIN lineups ON lineups.game_id = own.game_id AND play_number < last_play
    GROUP BY own.game_id, last_play, own.season, own.pts
)
SELECT * FROM sides
WHERE len(attack.players) = 5 AND len(defence.players) = 5 AND list_count(attack.players || defence.players) = 10
