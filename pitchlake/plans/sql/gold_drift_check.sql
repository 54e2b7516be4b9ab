-- Stored daily statistics that disagree with statistics recomputed from the match table.
WITH r AS (
  SELECT league_name, match_day, count(match_id) AS total_matches,
         CAST(sum(coalesce(score_home, 0) + coalesce(score_away, 0)) AS BIGINT) AS total_goals,
         CAST((200 * sum(coalesce(score_home, 0) + coalesce(score_away, 0)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_goals_match
  FROM match_state GROUP BY ALL
)
SELECT coalesce(s.league_name, r.league_name) AS league_name, coalesce(s.match_day, r.match_day) AS match_day,
       s.total_matches AS stored_matches, r.total_matches AS recomputed_matches,
       s.total_goals AS stored_goals, r.total_goals AS recomputed_goals,
       s.avg_goals_match AS stored_avg, r.avg_goals_match AS recomputed_avg
FROM league_day_stats s FULL OUTER JOIN r
  ON s.league_name IS NOT DISTINCT FROM r.league_name AND s.match_day = r.match_day
WHERE s.match_day IS NULL OR r.match_day IS NULL
   OR s.total_matches IS DISTINCT FROM r.total_matches
   OR s.total_goals IS DISTINCT FROM r.total_goals
   OR s.avg_goals_match IS DISTINCT FROM r.avg_goals_match
