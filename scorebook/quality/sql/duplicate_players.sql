-- needs: player_metadata
WITH people AS (
    SELECT player_id, birthdate,
           translate(regexp_replace(trim(player_name, ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
    FROM player_metadata
)
SELECT player_id, min(player_id) OVER person AS canonical_id, name_key, birthdate, count(*) OVER person AS group_size
FROM people WHERE name_key <> '' AND birthdate IS NOT NULL
WINDOW person AS (PARTITION BY name_key, birthdate)
QUALIFY group_size > 1
