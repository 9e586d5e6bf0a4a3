SELECT window_start, count(*) AS call_count, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
       count(*) FILTER (http_status = 429) AS throttled_calls,
       call_count >= 5 AND 5 * failed_calls > call_count AS is_alert
FROM (
    SELECT http_status,
           time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM profile_responses
)
GROUP BY window_start
