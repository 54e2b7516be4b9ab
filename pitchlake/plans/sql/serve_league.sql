-- Stored Série A matches of 2024-03-15.
SELECT match_id, league_name FROM match_state
WHERE match_day = DATE '2024-03-15' AND league_name = 'Brasileirão Série A'
