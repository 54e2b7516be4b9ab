-- Daily league statistics recomputed from the stored match table.
SELECT league_name, match_day,
       count(match_id) AS total_matches,
       CAST(sum(coalesce(score_home, 0) + coalesce(score_away, 0)) AS BIGINT) AS total_goals,
       CAST((200 * sum(coalesce(score_home, 0) + coalesce(score_away, 0)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_goals_match
FROM match_state
GROUP BY ALL
