-- Scores shown with missing values as zero.
SELECT match_id, CAST(coalesce(score_home, 0) AS INTEGER) AS score_home,
       CAST(coalesce(score_away, 0) AS INTEGER) AS score_away
FROM match_state
