-- Matches and goals per league and local day, from each match's latest snapshot.
WITH m AS (
  SELECT e.source_file, e.competition_code, e.season, u.pos, u.m
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
), flat AS (
  SELECT competition_code, season, source_file, pos,
         CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN m.id END AS match_id,
         CASE WHEN regexp_full_match(m.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS kickoff_utc,
         m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
           + INTERVAL 3 HOUR AS snapshot_ts
  FROM m
), latest AS (
  SELECT * FROM flat
  WHERE match_id IS NOT NULL AND kickoff_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, kickoff_utc DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
)
SELECT l.league_name,
       CAST(timezone('America/Sao_Paulo', timezone('UTC', kickoff_utc)) AS DATE) AS match_day,
       count(match_id) AS total_matches,
       CAST(sum(coalesce(score_home, 0) + coalesce(score_away, 0)) AS BIGINT) AS total_goals,
       CAST((200 * sum(coalesce(score_home, 0) + coalesce(score_away, 0)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_goals_match
FROM latest LEFT JOIN leagues l ON l.code = latest.competition_code
GROUP BY ALL
