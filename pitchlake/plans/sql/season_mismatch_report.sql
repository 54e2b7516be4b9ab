-- Envelopes of known competitions whose season disagrees with year plus offset.
SELECT e.source_file, e.competition_code, e.extraction_date, e.season,
       CAST(year(CAST(e.extraction_date AS DATE)) + l.season_offset AS BIGINT) AS expected_season
FROM raw_envelopes e JOIN leagues l ON l.code = e.competition_code
WHERE regexp_full_match(e.extraction_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(e.extraction_date AS DATE) IS NOT NULL
  AND (e.season IS NULL OR e.season <> year(CAST(e.extraction_date AS DATE)) + l.season_offset)
