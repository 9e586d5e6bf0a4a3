-- Every record of the table profile_records, cleaned and converted.
WITH typed AS (
    SELECT row_id, run_date,
           nullif(COLUMNS('^(player_name|team_name|position|height|country)$'), ''),
           TRY_CAST(regexp_extract(player_id,
               '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS BIGINT) AS player_id,
           TRY_CAST(regexp_extract(COLUMNS('^(weight|draft_number|.*_year)$'),
               '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT),
           TRY_CAST(regexp_extract(birthdate, '^\d{4}-\d\d-\d\d') AS DATE) AS born,
           regexp_extract(height, '^[[:space:]]*\+?(\d+)[[:space:]]*-[[:space:]]*\+?(\d+)[[:space:]]*$',
               ['feet', 'inches']) AS parts
    FROM profile_records
)
SELECT row_id, run_date, player_id, player_name, team_name, "position", height,
       round((TRY_CAST(parts.feet AS BIGINT) * 12 + TRY_CAST(parts.inches AS BIGINT)) * 2.54, 1)::DOUBLE AS height_cm,
       weight, country, CASE WHEN year(born) > 0 THEN born END AS birthdate,
       draft_year, draft_number, from_year, to_year, run_date AS ingestion_date,
       round(weight * 0.453592, 1)::DOUBLE AS weight_kg
FROM typed
