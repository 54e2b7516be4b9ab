-- Competitions that stand more than once in the same raw file.
SELECT source_file, competition_code, count(*) AS copies,
       count(DISTINCT {'date': extraction_date, 'season': season, 'matches': matches}) = 1 AS identical,
       CAST(sum(coalesce(len(matches), 0)) AS BIGINT) AS match_rows
FROM raw_envelopes WHERE competition_code IS NOT NULL
GROUP BY source_file, competition_code HAVING count(*) > 1
