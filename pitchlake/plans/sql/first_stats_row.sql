-- The statistics row of Série A on 2024-03-15.
SELECT match_day, league_name, total_matches, total_goals, avg_goals_match FROM league_day_stats
WHERE match_day = DATE '2024-03-15' AND league_name = 'Brasileirão Série A'
LIMIT 1
