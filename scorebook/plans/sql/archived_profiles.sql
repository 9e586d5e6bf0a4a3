-- The archived profile records.
SELECT * FROM raw_metadata
