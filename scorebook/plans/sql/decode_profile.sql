-- needs: decoded_responses
SELECT * EXCLUDE (fetched_at, http_status, failure) FROM decoded_responses WHERE failure IS NULL
