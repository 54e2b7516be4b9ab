-- Each team's last five results in a competition, most recent first.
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
), fin AS (
  SELECT * FROM latest
  WHERE kickoff_utc IS NOT NULL AND status = 'FINISHED' AND score_home IS NOT NULL AND score_away IS NOT NULL
    AND home_team IS NOT NULL AND away_team IS NOT NULL
), res AS (
  SELECT competition_code, match_id, kickoff_utc, home_team AS team, score_home AS gf, score_away AS ga FROM fin
  UNION ALL
  SELECT competition_code, match_id, kickoff_utc, away_team, score_away, score_home FROM fin
), recent AS (
  SELECT *, row_number() OVER (PARTITION BY competition_code, team ORDER BY kickoff_utc DESC, match_id DESC) AS n FROM res
)
SELECT competition_code, team,
       string_agg(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END, '' ORDER BY n) AS form,
       max(kickoff_utc) AS last_kickoff
FROM recent WHERE n <= 5 GROUP BY ALL
