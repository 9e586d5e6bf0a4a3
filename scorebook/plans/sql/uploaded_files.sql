-- The files under the raw prefixes, split into a lower-cased header and a list of records.
WITH split AS (
    SELECT object_key, uploaded_at, substr(split_part(object_key, '/', 1), 5) AS dataset,
           [
               [
                   CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ]
               FOR record IN regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
           ] AS records
    FROM raw_files
    WHERE regexp_matches(object_key, '^raw_(stats|metadata)/')
)
SELECT object_key, uploaded_at, dataset, coalesce([lower(name) FOR name IN records[1]], []) AS header,
       records[2:] AS records
FROM split
