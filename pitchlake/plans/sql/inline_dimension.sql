-- Each distinct feed code with its name from the fixed three-code table.
SELECT code,
       CASE code WHEN 'CL' THEN 'Champions League' WHEN 'BSA' THEN 'Brasileirão Série A'
                 WHEN '2152' THEN 'Copa Libertadores' END AS league_name
FROM (SELECT DISTINCT competition_code AS code FROM raw_envelopes)
