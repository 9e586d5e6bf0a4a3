-- needs: uploaded_profiles
WITH identified AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(player_id, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS BIGINT) AS player_id
    )
    FROM uploaded_profiles
)
SELECT * EXCLUDE (object_key, uploaded_at, record_number), object_key FROM identified WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY uploaded_at DESC, object_key DESC, record_number DESC) = 1
