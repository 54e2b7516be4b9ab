-- Average goals per match rounded half up on the exact ratio.
SELECT match_day, league_name, total_goals, total_matches,
       CASE WHEN total_matches > 0 THEN
         sign(total_goals) * ((200 * abs(total_goals) + total_matches) // (2 * total_matches)) / 100.0
       END AS avg_rounded
FROM league_day_stats
