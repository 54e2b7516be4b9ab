-- Stored daily statistics, newest day first.
SELECT match_day, league_name, total_matches, total_goals, avg_goals_match FROM league_day_stats
ORDER BY match_day DESC, league_name ASC NULLS FIRST
