-- Feed codes missing from the league dimension, with volume and the probable code.
WITH c AS (
  SELECT competition_code, count(*) AS envelopes, CAST(sum(coalesce(len(matches), 0)) AS BIGINT) AS matches
  FROM raw_envelopes WHERE competition_code IS NOT NULL GROUP BY ALL
)
SELECT c.competition_code, c.envelopes, c.matches, l.code AS probable_code
FROM c LEFT JOIN leagues l ON l.code = upper(trim(c.competition_code))
WHERE c.competition_code NOT IN (SELECT code FROM leagues)
