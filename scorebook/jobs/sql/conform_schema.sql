-- needs: uploaded_files
WITH compared AS (
    SELECT *, [name FOR name IN declared IF NOT list_contains(header, name)] AS missing,
           [name FOR name IN header IF NOT list_contains(declared, name)] AS extra,
           [list_position(header, name) FOR name IN declared IF list_contains(header, name)] AS places
    FROM (
        SELECT *, ['player_id', 'player_name', 'team_name', 'position', 'height', 'weight', 'country', 'birthdate',
                   'draft_year', 'draft_number', 'from_year', 'to_year'] AS declared
        FROM uploaded_files WHERE dataset = 'metadata'
    )
)
SELECT object_key, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns, places <> list_sort(places) AS reordered,
       len(missing) = 0 AS accepted, len(records) AS record_count
FROM compared
