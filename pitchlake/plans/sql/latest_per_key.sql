-- One row per 32-bit match id: the row of the latest snapshot.
WITH m AS (
  SELECT e.source_file, e.competition_code, e.season, u.pos, u.m
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
), flat AS (
  SELECT source_file, competition_code, season, pos,
         CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(m.id AS INTEGER) END AS match_id,
         CASE WHEN regexp_full_match(m.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS match_timestamp_utc,
         m.status AS status, m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
           + INTERVAL 3 HOUR AS snapshot_ts
  FROM m
)
SELECT match_id, snapshot_ts, status, score_home, score_away, match_timestamp_utc
FROM flat WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, match_timestamp_utc DESC NULLS LAST,
    status DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
