-- Every two matches that list the same official and kick off less than two hours apart.
WITH m AS (
  SELECT e.source_file, e.competition_code, e.season, u.pos, u.m
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
), flat AS (
  SELECT competition_code, season, source_file, pos,
         CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(m.id AS INTEGER) END AS match_id,
         CASE WHEN regexp_full_match(m.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS match_timestamp_utc,
         m.status AS status, m.homeTeam.name AS home_team, m.awayTeam.name AS away_team,
         m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away, m.referees AS referees,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
           + INTERVAL 3 HOUR AS snapshot_ts
  FROM m
), latest AS (
  SELECT * FROM flat WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, match_timestamp_utc DESC NULLS LAST, status DESC NULLS LAST,
    home_team DESC NULLS LAST, away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
)
, booked AS (
  SELECT DISTINCT match_id, match_timestamp_utc AS kickoff, r.official.id AS referee_id
  FROM latest, LATERAL (SELECT unnest(referees) AS official) r
  WHERE match_timestamp_utc IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' AND r.official.id IS NOT NULL
)
SELECT a.referee_id, a.match_id AS match_a, b.match_id AS match_b, a.kickoff AS kickoff_a, b.kickoff AS kickoff_b,
       (7200 - CAST(abs(epoch(a.kickoff) - epoch(b.kickoff)) AS BIGINT)) // 60 AS overlap_minutes
FROM booked a JOIN booked b ON a.referee_id = b.referee_id AND a.match_id < b.match_id
WHERE abs(epoch(a.kickoff) - epoch(b.kickoff)) < 7200
