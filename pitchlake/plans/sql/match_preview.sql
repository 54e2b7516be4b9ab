-- Each match with the results known before its kick-off, found by joining matches with results.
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
), matches AS (
  SELECT * FROM latest WHERE kickoff_utc IS NOT NULL AND home_team <> away_team
), results AS (
  SELECT *, score_home - score_away AS diff FROM matches
  WHERE status = 'FINISHED' AND score_home IS NOT NULL AND score_away IS NOT NULL
), sides AS (
  SELECT competition_code, season, kickoff_utc, home_team AS team, away_team AS other, diff FROM results
  UNION ALL
  SELECT competition_code, season, kickoff_utc, away_team, home_team, -diff FROM results
), known AS (
  SELECT m.match_id, s.team = m.home_team AS of_home, s.season IS NOT DISTINCT FROM m.season AS same_season,
         s.other IN (m.home_team, m.away_team) AS meeting, s.diff,
         CASE WHEN s.diff > 0 THEN 3 WHEN s.diff = 0 THEN 1 ELSE 0 END AS points
  FROM matches m JOIN sides s ON s.competition_code IS NOT DISTINCT FROM m.competition_code
    AND s.kickoff_utc < m.kickoff_utc AND s.team IN (m.home_team, m.away_team)
), totals AS (
  SELECT match_id,
         count(*) FILTER (of_home AND same_season) AS hp, sum(points) FILTER (of_home AND same_season) AS hpts,
         sum(diff) FILTER (of_home AND same_season) AS hd,
         count(*) FILTER (NOT of_home AND same_season) AS ap, sum(points) FILTER (NOT of_home AND same_season) AS apts,
         sum(diff) FILTER (NOT of_home AND same_season) AS ad,
         count(*) FILTER (of_home AND meeting) AS met, count(*) FILTER (of_home AND meeting AND diff > 0) AS hw,
         count(*) FILTER (NOT of_home AND meeting AND diff > 0) AS aw
  FROM known GROUP BY match_id
)
SELECT match_id, kickoff_utc AS kickoff, competition_code, season, home_team, away_team,
       coalesce(hp, 0) AS home_played, CAST(coalesce(hpts, 0) AS BIGINT) AS home_points, CAST(coalesce(hd, 0) AS BIGINT) AS home_goal_diff,
       coalesce(ap, 0) AS away_played, CAST(coalesce(apts, 0) AS BIGINT) AS away_points, CAST(coalesce(ad, 0) AS BIGINT) AS away_goal_diff,
       coalesce(met, 0) AS meetings, coalesce(hw, 0) AS home_team_wins, coalesce(aw, 0) AS away_team_wins
FROM matches LEFT JOIN totals USING (match_id)
