-- Stored matches of 2024-03-15.
SELECT match_id, league_name, match_day FROM match_state WHERE match_day = DATE '2024-03-15'
