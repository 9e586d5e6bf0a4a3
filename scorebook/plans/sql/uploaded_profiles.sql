-- Every record of the uploaded profile files, bound by its file's header.
-- needs: uploaded_files
WITH bound AS (
    SELECT object_key, uploaded_at, record_number,
           [
               nullif(record[list_position(header, name)], '')
               FOR name IN ['player_id', 'player_name', 'team_name', 'position', 'height', 'weight', 'country',
                            'birthdate', 'draft_year', 'draft_number', 'from_year', 'to_year', 'jersey', 'school']
           ] AS cells
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_number FROM uploaded_files)
    WHERE dataset = 'metadata'
)
SELECT object_key, uploaded_at, record_number, cells[1] AS player_id, cells[2] AS player_name, cells[3] AS team_name,
       cells[4] AS "position", cells[5] AS height, cells[6] AS weight, cells[7] AS country, cells[8] AS birthdate,
       cells[9] AS draft_year, cells[10] AS draft_number, cells[11] AS from_year, cells[12] AS to_year,
       cells[13] AS jersey, cells[14] AS school
FROM bound
