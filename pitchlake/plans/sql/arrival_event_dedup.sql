-- One notification per event id, raw data files only.
SELECT DISTINCT event_id, event_time, bucket, object_key, object_size, etag
FROM file_events
WHERE regexp_full_match(object_key, 'raw/matches_data_\d{8}_\d{6}\.json')
