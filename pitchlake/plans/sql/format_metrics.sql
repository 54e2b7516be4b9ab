-- Daily statistics as they are displayed.
SELECT match_day, league_name, coalesce(total_goals, 0) AS total_goals_shown,
       format('{:.2f}', coalesce(avg_goals_match, 0)) AS avg_text
FROM league_day_stats
