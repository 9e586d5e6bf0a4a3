-- needs: loaded_profiles
WITH starts AS (
    SELECT player_id, ingestion_date AS valid_from, struct_pack(team_name, "position", weight, country) AS state
    FROM loaded_profiles
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_id ORDER BY ingestion_date)
)
SELECT player_id, valid_from, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, unnest(state)
FROM starts
