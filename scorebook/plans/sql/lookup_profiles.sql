-- needs: distinct_players, latest_responses
SELECT requested_id,
       nullif(COLUMNS(* EXCLUDE (response_id, requested_id, fetched_at, http_status, failure, attempts)), '')
FROM latest_responses
WHERE failure IS NULL AND requested_id IN (SELECT player_id FROM distinct_players)
