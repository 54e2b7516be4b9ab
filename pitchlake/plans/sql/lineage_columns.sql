-- Raw envelopes with the run's time and the instant in the file name, which is stamped at UTC-3.
SELECT source_file, competition_code, extraction_date, season, TIMESTAMP '2024-07-01 00:00:00' AS ingestion_ts,
       strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
         + INTERVAL 3 HOUR AS snapshot_ts
FROM raw_envelopes
