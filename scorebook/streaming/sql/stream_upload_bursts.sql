-- needs: routed_notices
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY dataset ORDER BY event_time) AS gap FROM routed_notices
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY dataset ORDER BY event_time) AS burst
    FROM gaps
)
SELECT dataset, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS notice_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM numbered GROUP BY dataset, burst
