-- Seven-day trailing goals, matches and average per league.
SELECT league_name, match_day,
       CAST(sum(total_goals) OVER w AS BIGINT) AS goals_7d,
       CAST(sum(total_matches) OVER w AS BIGINT) AS matches_7d,
       CASE WHEN sum(total_matches) OVER w <> 0 THEN sum(total_goals) OVER w / sum(total_matches) OVER w END AS avg_7d
FROM league_day_stats
WINDOW w AS (PARTITION BY league_name ORDER BY match_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
