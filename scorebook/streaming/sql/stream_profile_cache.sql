-- needs: decoded_responses
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, response_id DESC) - 1 AS later
    FROM decoded_responses
)
SELECT requested_id AS player_id, response_id, fetched_at, player_name, team_name, "position", country,
       later AS failures_since
FROM numbered WHERE failure IS NULL
QUALIFY later = min(later) OVER (PARTITION BY requested_id)
