-- The stored match table as it is.
SELECT * FROM match_state
