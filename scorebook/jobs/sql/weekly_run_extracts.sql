-- The records that two weekly runs land, in order of the id asked for.
-- needs: current_lines, decoded_responses
WITH players AS (
    SELECT DISTINCT run_date, player_id AS requested_id
    FROM current_lines JOIN (VALUES (DATE '2025-03-03'), (DATE '2025-04-14')) AS runs(run_date) ON game_date <= run_date
    WHERE season = '2024-25' AND season_type = 'Regular Season'
)
SELECT *, requested_id AS row_id
FROM players JOIN decoded_responses USING (requested_id)
WHERE fetched_at::DATE <= run_date
QUALIFY row_number() OVER (PARTITION BY run_date, requested_id ORDER BY fetched_at DESC, response_id DESC) = 1
    AND failure IS NULL
