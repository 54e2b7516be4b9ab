-- Leagues playing on 2024-03-15.
SELECT DISTINCT league_name FROM match_state WHERE match_day = DATE '2024-03-15'
