-- Raw files announced but missing, or present but never announced.
WITH a AS (SELECT DISTINCT object_key AS k FROM file_events
           WHERE regexp_full_match(object_key, 'raw/matches_data_\d{8}_\d{6}\.json')),
     p AS (SELECT DISTINCT source_file AS k FROM raw_envelopes)
SELECT coalesce(a.k, p.k) AS file_key, a.k IS NOT NULL AS has_event, p.k IS NOT NULL AS has_rows
FROM a FULL OUTER JOIN p ON a.k = p.k
WHERE a.k IS NULL OR p.k IS NULL
