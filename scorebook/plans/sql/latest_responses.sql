-- The latest response for each id asked for, and the number of attempts.
-- needs: decoded_responses
SELECT *, count(*) OVER (PARTITION BY requested_id) AS attempts FROM decoded_responses
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, response_id DESC) = 1
