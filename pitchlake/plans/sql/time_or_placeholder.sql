-- Kick-off label or a placeholder.
SELECT match_id, coalesce(match_time, '--:--') AS kickoff_label FROM match_state
