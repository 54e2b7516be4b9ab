-- Total goals and two-decimal average of Série A on 2024-03-15.
SELECT coalesce(total_goals, 0) AS total_goals, printf('%.2f', coalesce(avg_goals_match, 0.0)) AS avg_goals_text
FROM league_day_stats
WHERE match_day = DATE '2024-03-15' AND league_name = 'Brasileirão Série A'
LIMIT 1
