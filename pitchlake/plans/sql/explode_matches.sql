-- One row per match element with its 0-based position.
SELECT e.source_file, e.competition_code, e.season, CAST(u.pos - 1 AS INTEGER) AS pos,
       u.m.id AS id, u.m.utcDate AS utcDate, u.m.status AS status
FROM raw_envelopes e, LATERAL (SELECT unnest(e.matches) AS m, generate_subscripts(e.matches, 1) AS pos) u
