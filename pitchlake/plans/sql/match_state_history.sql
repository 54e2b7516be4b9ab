-- Validity intervals of each match's unchanged state.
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
), snaps AS (
  SELECT match_id, snapshot_ts, status, score_home, score_away, kickoff FROM loc
  WHERE match_id IS NOT NULL AND kickoff IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, snapshot_ts ORDER BY status DESC NULLS LAST,
    score_home DESC NULLS LAST, score_away DESC NULLS LAST, kickoff DESC NULLS LAST) = 1
), changes AS (
  SELECT * FROM snaps
  WINDOW w AS (PARTITION BY match_id ORDER BY snapshot_ts)
  QUALIFY lag(snapshot_ts) OVER w IS NULL OR status IS DISTINCT FROM lag(status) OVER w
    OR score_home IS DISTINCT FROM lag(score_home) OVER w OR score_away IS DISTINCT FROM lag(score_away) OVER w
    OR kickoff IS DISTINCT FROM lag(kickoff) OVER w
), spans AS (
  SELECT *, lead(snapshot_ts) OVER (PARTITION BY match_id ORDER BY snapshot_ts) AS valid_to FROM changes
)
SELECT match_id, snapshot_ts AS valid_from, valid_to, status, score_home, score_away, kickoff,
       valid_to IS NULL AS is_current
FROM spans
