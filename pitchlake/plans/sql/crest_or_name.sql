-- Display badge: the crest, or the team name when the crest is missing or empty.
SELECT match_id,
       CASE WHEN logo_home IS NULL OR logo_home = '' THEN home_team ELSE logo_home END AS home_badge,
       CASE WHEN logo_away IS NULL OR logo_away = '' THEN away_team ELSE logo_away END AS away_badge
FROM match_state
