-- Every request with the last row that its moment knew of each match, kept if it is of the competition and day.
WITH m AS (
  SELECT e.source_file, e.competition_code, e.season, u.pos, u.m
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
), flat AS (
  SELECT competition_code, season, source_file, pos,
         CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(m.id AS INTEGER) END AS match_id,
         CASE WHEN regexp_full_match(m.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS match_timestamp_utc,
         m.status AS status, m.homeTeam.name AS home_team, m.awayTeam.name AS away_team,
         m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
           + INTERVAL 3 HOUR AS snapshot_ts
  FROM m
), versions AS (
  SELECT * FROM flat WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, snapshot_ts ORDER BY source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, match_timestamp_utc DESC NULLS LAST, status DESC NULLS LAST,
    home_team DESC NULLS LAST, away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
)
, known AS (
  SELECT r.response_id, r.competition_code AS asked_code, CAST(timezone('UTC', r.fetched_at) - INTERVAL 3 HOUR AS DATE) AS asked_day, v.*
  FROM api_responses r JOIN versions v ON v.snapshot_ts <= timezone('UTC', r.fetched_at)
  QUALIFY row_number() OVER (PARTITION BY r.response_id, v.match_id ORDER BY v.snapshot_ts DESC) = 1
)
SELECT response_id, match_id, snapshot_ts, match_timestamp_utc, status, home_team, away_team, score_home, score_away
FROM known
WHERE competition_code = asked_code
  AND CAST(timezone('America/Sao_Paulo', timezone('UTC', match_timestamp_utc)) AS DATE) = asked_day
