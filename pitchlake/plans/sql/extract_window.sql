-- Matches the ingestion request of 2024-03-15 asks for.
SELECT match_id, competition_code, season, match_timestamp_utc FROM match_state
WHERE competition_code IN ('BSA', 'CL', '2152')
  AND season = CASE WHEN competition_code = 'CL' THEN 2023 ELSE 2024 END
  AND CAST(timezone('UTC', match_timestamp_utc) AS DATE) BETWEEN DATE '2024-03-15' AND DATE '2024-03-16'
