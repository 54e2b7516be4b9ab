-- Daily statistics of the days touched by results that came in a file of a later day than the match.
WITH m AS (
  SELECT e.source_file, e.competition_code, e.season, u.pos, u.m
  FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
), flat AS (
  SELECT competition_code, season, source_file, pos,
         CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN m.id END AS match_id,
         CASE WHEN regexp_full_match(m.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') END AS kickoff_utc,
         m.status AS status, m.homeTeam.name AS home_team, m.awayTeam.name AS away_team,
         m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away,
         strptime(regexp_extract(source_file, 'matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') AS stamp
  FROM m
), newest AS (
  SELECT *, stamp + INTERVAL 3 HOUR AS snapshot_ts,
         CAST(((kickoff_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS match_day
  FROM flat WHERE match_id IS NOT NULL AND kickoff_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY stamp DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, kickoff_utc DESC, status DESC NULLS LAST,
    home_team DESC NULLS LAST, away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
), applied AS (
  SELECT n.*, l.league_name, s.match_day AS old_day
  FROM newest n LEFT JOIN match_state s USING (match_id) LEFT JOIN leagues l ON l.code = n.competition_code
  WHERE CAST(n.stamp AS DATE) > n.match_day AND (s.match_id IS NULL OR n.snapshot_ts > s.snapshot_ts::TIMESTAMP)
), silver AS (
  SELECT match_id, league_name, match_day, score_home, score_away FROM applied
  UNION ALL
  SELECT match_id, league_name, match_day, score_home, score_away FROM match_state
  WHERE match_id NOT IN (SELECT match_id FROM applied)
), gold AS (
  SELECT league_name, match_day, count(*) AS total_matches,
         CAST(sum(coalesce(score_home, 0) + coalesce(score_away, 0)) AS BIGINT) AS total_goals
  FROM silver
  WHERE match_day IN (SELECT match_day FROM applied UNION SELECT old_day FROM applied WHERE old_day IS NOT NULL)
  GROUP BY league_name, match_day
)
SELECT *, ((200 * total_goals + total_matches) // (2 * total_matches)) / 100 AS avg_goals_match FROM gold
