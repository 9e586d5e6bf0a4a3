-- Each notice of a new raw file, once.
SELECT DISTINCT event_id, substr(split_part(detail.object_key, '/', 1), 5) AS dataset, detail.object_key, event_time,
       TRY_CAST(regexp_extract(split_part(detail.object_key, '/', 2), '^\d{4}-\d\d-\d\d$') AS DATE) AS run_date,
       detail.size_bytes
FROM arrival_events
WHERE event_source = 'object.store' AND detail_type = 'API Call' AND detail.event_name = 'PutObject'
  AND detail.bucket_name = 'example-lake' AND regexp_matches(detail.object_key, '^raw_(stats|metadata)/')
