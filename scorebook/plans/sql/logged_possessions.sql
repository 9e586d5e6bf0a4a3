-- Each unbroken run of one team's ball actions in a period.
-- needs: current_plays
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, period ORDER BY play_number)
              - row_number() OVER (PARTITION BY game_id, period, team_id ORDER BY play_number) AS run
    FROM current_plays
    WHERE team_id IS NOT NULL AND action IN ('two_pointer', 'three_pointer', 'free_throw', 'rebound', 'turnover')
)
SELECT game_id, team_id, max(play_number) AS last_play, arg_max(season, play_number) AS season,
       coalesce(sum(pts), 0)::BIGINT AS pts, count(*) FILTER (action = 'turnover') AS turnovers,
       count(*) FILTER (action = 'rebound') - (arg_min(action, play_number) = 'rebound')::INT AS offensive_rebounds
FROM numbered GROUP BY game_id, period, team_id, run
