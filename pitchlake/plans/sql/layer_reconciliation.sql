-- Matches per day in the feed, the stored match table and the daily statistics.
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
), latest AS (
  SELECT * FROM flat WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY stamp DESC, source_file DESC, pos DESC,
    competition_code DESC NULLS LAST, season DESC NULLS LAST, status DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST, score_home DESC NULLS LAST, score_away DESC NULLS LAST) = 1
), feed AS (
  SELECT match_id, stamp + INTERVAL 3 HOUR AS snapshot_ts,
         CAST(((kickoff_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS match_day
  FROM latest WHERE kickoff_utc IS NOT NULL
), days AS (
  SELECT match_day FROM feed UNION SELECT match_day FROM match_state UNION SELECT match_day FROM league_day_stats
), fed AS (
  SELECT f.match_day, count(*) AS feed_matches, count(*) FILTER (s.match_id IS NULL) AS missing_in_silver,
         count(*) FILTER (s.match_day <> f.match_day) AS on_other_day,
         count(*) FILTER (s.match_day = f.match_day AND s.snapshot_ts::TIMESTAMP < f.snapshot_ts) AS stale
  FROM feed f LEFT JOIN match_state s USING (match_id) GROUP BY f.match_day
), stored AS (
  SELECT match_day, count(*) AS stored_matches,
         count(*) FILTER (match_id NOT IN (SELECT match_id FROM feed)) AS only_in_silver
  FROM match_state GROUP BY match_day
), gold AS (
  SELECT match_day, CAST(sum(total_matches) AS BIGINT) AS gold_matches FROM league_day_stats GROUP BY match_day
)
SELECT match_day, coalesce(feed_matches, 0) AS feed_matches, coalesce(stored_matches, 0) AS stored_matches, coalesce(gold_matches, 0) AS gold_matches,
       coalesce(missing_in_silver, 0) AS missing_in_silver, coalesce(on_other_day, 0) AS on_other_day, coalesce(stale, 0) AS stale,
       coalesce(only_in_silver, 0) AS only_in_silver
FROM days LEFT JOIN fed USING (match_day) LEFT JOIN stored USING (match_day) LEFT JOIN gold USING (match_day)
