-- Matches whose newest row came in a file of a later day and differs from the one that was stored.
WITH m AS (
  SELECT e.source_file, e.competition_code, e.season, u.pos, u.m
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
), flat AS (
  SELECT source_file, competition_code, season, pos, m.id AS id, m.utcDate AS utc_date,
         CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(m.id AS INTEGER) END AS match_id,
         CASE WHEN regexp_full_match(m.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS kickoff,
         m.status AS status, m.homeTeam.name AS home_team, m.awayTeam.name AS away_team,
         m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away,
         m.homeTeam.crest AS logo_home, m.awayTeam.crest AS logo_away,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
           + INTERVAL 3 HOUR AS snapshot_ts
  FROM m
), loc AS (
  SELECT *, timezone('America/Sao_Paulo', timezone('UTC', kickoff)) AS local_ts FROM flat
), valid AS (
  SELECT match_id, snapshot_ts, source_file, pos, competition_code, season, kickoff, status, home_team, away_team,
         score_home, score_away, logo_home, logo_away, CAST(local_ts AS DATE) AS match_day,
         CAST(snapshot_ts - INTERVAL 3 HOUR AS DATE) AS file_day
  FROM loc WHERE match_id IS NOT NULL AND kickoff IS NOT NULL
), newest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, kickoff DESC, status DESC NULLS LAST, home_team DESC NULLS LAST,
    away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST, logo_home DESC NULLS LAST, logo_away DESC NULLS LAST) = 1
), kept AS (
  SELECT * FROM valid WHERE match_day = file_day
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, kickoff DESC, status DESC NULLS LAST, home_team DESC NULLS LAST,
    away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST, logo_home DESC NULLS LAST, logo_away DESC NULLS LAST) = 1
)
SELECT n.match_id, k.status AS kept_status, k.score_home AS kept_score_home, k.score_away AS kept_score_away,
       n.status AS newest_status, n.score_home AS newest_score_home, n.score_away AS newest_score_away,
       n.snapshot_ts AS newest_snapshot_ts, n.file_day - n.match_day AS lag_days
FROM newest n LEFT JOIN kept k USING (match_id)
WHERE n.file_day > n.match_day
  AND (k.status IS DISTINCT FROM n.status OR k.score_home IS DISTINCT FROM n.score_home
       OR k.score_away IS DISTINCT FROM n.score_away)
