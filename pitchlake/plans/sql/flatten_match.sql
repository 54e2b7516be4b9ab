-- Every match element projected onto the flat silver columns.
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
)
SELECT source_file, competition_code, season, match_id, kickoff AS match_timestamp_utc, local_ts AS match_timestamp_br,
       strftime(local_ts, '%H:%M') AS match_time, status, home_team, away_team, score_home, score_away, logo_home, logo_away
FROM loc
