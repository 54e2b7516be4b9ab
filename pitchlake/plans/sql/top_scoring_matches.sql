-- The three highest-scoring finished matches per competition and local month, ties included.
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
), latest AS (
  SELECT * FROM loc WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, kickoff DESC NULLS LAST, status DESC NULLS LAST,
    home_team DESC NULLS LAST, away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
), fin AS (
  SELECT competition_code, strftime(local_ts, '%Y-%m') AS month, match_id,
         CAST(score_home + score_away AS BIGINT) AS goals
  FROM latest WHERE kickoff IS NOT NULL AND status = 'FINISHED' AND score_home IS NOT NULL
    AND score_away IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY competition_code, month ORDER BY goals DESC) AS INTEGER) AS rank FROM fin)
WHERE rank <= 3
