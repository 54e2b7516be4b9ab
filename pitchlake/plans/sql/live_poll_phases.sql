-- Polls of a competition that follow each other within 45 minutes, and the running matches they caught.
WITH polls AS (
  SELECT DISTINCT competition_code, source_file,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') + INTERVAL 3 HOUR AS polled
  FROM raw_envelopes WHERE competition_code IS NOT NULL
), breaks AS (
  SELECT *, coalesce(polled - lag(polled) OVER (PARTITION BY competition_code ORDER BY polled) > INTERVAL 45 MINUTE, true) AS begins
  FROM polls
), phases AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY competition_code ORDER BY polled) AS phase FROM breaks
), live AS (
  SELECT competition_code, source_file, u.m.id AS id
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m) u WHERE u.m.status IN ('IN_PLAY', 'PAUSED')
)
SELECT p.competition_code, min(polled) AS phase_start, max(polled) AS phase_end, count(DISTINCT p.source_file) AS polls,
       count(DISTINCT id) AS live_matches
FROM phases p LEFT JOIN live l USING (competition_code, source_file)
GROUP BY p.competition_code, phase HAVING count(DISTINCT p.source_file) > 1
