-- Envelope count of 2023-12-31, a day without files.
SELECT DATE '2023-12-31' AS day, count(*) AS envelope_rows FROM raw_envelopes
WHERE regexp_full_match(source_file, 'raw/matches_data_20231231_\d{6}\.json')
