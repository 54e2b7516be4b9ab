-- Goals of each match element, missing scores counted as zero.
SELECT m.id AS id, m.score.fullTime.home AS score_home, m.score.fullTime.away AS score_away,
       coalesce(m.score.fullTime.home, 0) + coalesce(m.score.fullTime.away, 0) AS goals
FROM (SELECT unnest(matches) AS m FROM raw_envelopes)
