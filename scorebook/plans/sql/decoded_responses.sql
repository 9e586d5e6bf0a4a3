-- Every saved response with its profile values, or the reason why it has none.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS answer FROM profile_responses
), records AS (
    SELECT *, json_extract(answer, '$.CommonPlayerInfo[0]') AS record FROM parsed
)
SELECT response_id, player_id AS requested_id, fetched_at, http_status,
       CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'no_record' END AS failure,
       record ->> 'PERSON_ID' AS player_id, record ->> 'DISPLAY_FIRST_LAST' AS player_name,
       record ->> 'TEAM_NAME' AS team_name, record ->> 'POSITION' AS "position", record ->> 'HEIGHT' AS height,
       record ->> 'WEIGHT' AS weight, record ->> 'COUNTRY' AS country, record ->> 'BIRTHDATE' AS birthdate,
       record ->> 'DRAFT_YEAR' AS draft_year, record ->> 'DRAFT_NUMBER' AS draft_number,
       record ->> 'FROM_YEAR' AS from_year, record ->> 'TO_YEAR' AS to_year
FROM records
