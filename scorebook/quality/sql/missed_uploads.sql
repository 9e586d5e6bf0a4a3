-- needs: routed_notices
WITH due AS (
    SELECT unnest(if(isodow(day) = 1, ['stats', 'metadata'], ['stats'])) AS dataset, day::DATE AS due_date
    FROM generate_series(DATE '2024-04-01', DATE '2025-04-30', INTERVAL 1 DAY) AS days(day)
    WHERE month(day) NOT BETWEEN 5 AND 9
), latest AS (
    SELECT due.dataset, due_date, max(event_time) AS last_upload
    FROM due LEFT JOIN routed_notices AS notice ON notice.dataset = due.dataset AND event_time::DATE <= due_date
    GROUP BY ALL
)
SELECT *, (due_date - last_upload::DATE)::INT AS days_silent FROM latest WHERE days_silent IS DISTINCT FROM 0
