-- Envelopes of the files stamped on 2024-03-15.
SELECT source_file, competition_code, extraction_date, season, CAST(coalesce(len(matches), 0) AS INTEGER) AS match_count
FROM raw_envelopes
WHERE regexp_full_match(source_file, 'raw/matches_data_20240315_\d{6}\.json')
