-- Raw ids narrowed to 32 bits; out-of-range ids become NULL.
SELECT m.id AS id, CASE WHEN m.id BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(m.id AS INTEGER) END AS match_id
FROM (SELECT unnest(matches) AS m FROM raw_envelopes)
