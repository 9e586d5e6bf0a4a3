-- needs: distinct_players, latest_responses
SELECT player.player_id, coalesce(failure, 'no_response') AS reason, response_id, http_status,
       coalesce(attempts, 0) AS attempts
FROM distinct_players AS player LEFT JOIN latest_responses ON requested_id = player.player_id
WHERE failure IS NOT NULL OR response_id IS NULL
