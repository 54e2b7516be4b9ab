-- One row per club: names equal but for outer spaces and letter case belong together.
WITH m AS (
  SELECT competition_code, source_file, unnest(matches) AS m FROM raw_envelopes
), entries AS (
  SELECT competition_code, source_file, m.homeTeam.name AS name, m.homeTeam.crest AS crest FROM m
  UNION ALL
  SELECT competition_code, source_file, m.awayTeam.name, m.awayTeam.crest FROM m
), named AS (
  SELECT *, trim(name, ' ') AS team, lower(trim(name, ' ')) AS club,
         regexp_extract(source_file, '(\d{8}_\d{6})\.json$', 1) AS stamp
  FROM entries WHERE trim(name, ' ') <> ''
), shown AS (
  SELECT club, team FROM named GROUP BY club, team
  QUALIFY row_number() OVER (PARTITION BY club ORDER BY count(*) DESC, team) = 1
), crests AS (
  SELECT club, crest FROM named WHERE crest <> ''
  QUALIFY row_number() OVER (PARTITION BY club ORDER BY stamp DESC, crest DESC) = 1
), clubs AS (
  SELECT club, list_sort(list(DISTINCT name)) AS spellings,
         coalesce(list_sort(list(DISTINCT upper(trim(competition_code, ' '))) FILTER (competition_code IS NOT NULL)), []) AS competitions,
         count(*) AS entries
  FROM named GROUP BY club
)
SELECT team, spellings, competitions, crest, entries
FROM clubs JOIN shown USING (club) LEFT JOIN crests USING (club)
