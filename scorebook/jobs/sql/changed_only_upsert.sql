-- needs: loaded_profiles
WITH states AS (
    SELECT *, (player_name, team_name, "position", height, weight, country, birthdate,
               draft_year, draft_number, from_year, to_year) AS state
    FROM loaded_profiles
), changes AS (
    SELECT * EXCLUDE (state) FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_id ORDER BY ingestion_date)
)
SELECT *, count(*) OVER (PARTITION BY player_id) - 1 AS change_count FROM changes
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY player_id)
