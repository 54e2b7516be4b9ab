-- The Série A matches of 2024-03-15 as displayed.
SELECT match_id,
       CASE WHEN logo_home IS NULL OR logo_home = '' THEN home_team ELSE logo_home END AS home_badge,
       coalesce(score_home, 0) AS score_home,
       coalesce(score_away, 0) AS score_away,
       CASE WHEN logo_away IS NULL OR logo_away = '' THEN away_team ELSE logo_away END AS away_badge,
       coalesce(match_time, '--:--') AS kickoff_label
FROM match_state
WHERE match_day = DATE '2024-03-15' AND league_name = 'Brasileirão Série A'
ORDER BY match_timestamp_br, match_id
