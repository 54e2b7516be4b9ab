-- Matches in which a lead was lost, from the scores of consecutive snapshots.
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
, leads AS (
  SELECT match_id, snapshot_ts, CAST(sign(score_home - score_away) AS INTEGER) AS lead
  FROM versions WHERE score_home IS NOT NULL AND score_away IS NOT NULL
), steps AS (
  SELECT *, lag(lead) OVER (PARTITION BY match_id ORDER BY snapshot_ts) AS before,
         (SELECT arg_max(e.lead, e.snapshot_ts) FROM leads e
          WHERE e.match_id = l.match_id AND e.snapshot_ts < l.snapshot_ts AND e.lead <> 0) AS last_leader
  FROM leads l
)
SELECT match_id, count(*) FILTER (before <> 0 AND lead <> before) AS leads_lost,
       count(*) FILTER (lead <> 0 AND lead <> last_leader) AS lead_changes,
       CASE arg_min(lead, snapshot_ts) FILTER (lead <> 0) WHEN 1 THEN 'home' ELSE 'away' END AS first_leader,
       CASE arg_max(lead, snapshot_ts) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'level' END AS final_leader
FROM steps GROUP BY match_id HAVING leads_lost > 0
