-- needs: uploaded_files
WITH file_columns AS (
    SELECT dataset, object_key, column_name,
           [NULL] || [nullif(record[list_position(header, column_name)], '') FOR record IN records] AS cells
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM uploaded_files)
    WHERE column_name <> ''
), counts AS (
    SELECT dataset, column_name, count(DISTINCT object_key) AS file_count, count(cell) AS value_count,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d{1,18}')) AS whole_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) AS number_values,
           count(TRY_CAST(regexp_extract(cell, '^\d{4}-\d\d-\d\d') AS DATE)) AS date_values
    FROM (SELECT dataset, object_key, column_name, unnest(cells) AS cell FROM file_columns)
    GROUP BY ALL
)
SELECT *, CASE WHEN value_count = 0 THEN 'string'
               WHEN whole_values >= 0.9 * value_count THEN 'bigint'
               WHEN number_values >= 0.9 * value_count THEN 'double'
               WHEN date_values >= 0.9 * value_count THEN 'date'
               ELSE 'string' END AS proposed_type
FROM counts
