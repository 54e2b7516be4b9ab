-- Per raw file: envelopes, unreadable rows, matches, bad ids and kick-offs, unknown codes.
SELECT source_file,
       count(*) AS envelopes,
       CAST(sum(CASE WHEN competition_code IS NULL AND extraction_date IS NULL AND season IS NULL AND matches IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_envelopes,
       CAST(sum(coalesce(len(matches), 0)) AS BIGINT) AS matches,
       CAST(sum(coalesce(len(list_filter(matches, lambda x: x.id IS NULL)), 0)) AS BIGINT) AS null_ids,
       CAST(sum(coalesce(len(list_filter(matches, lambda x: x.id NOT BETWEEN -2147483648 AND 2147483647)), 0)) AS BIGINT) AS oversized_ids,
       CAST(sum(coalesce(len(list_filter(matches, lambda x: x.utcDate IS NULL
            OR NOT regexp_full_match(x.utcDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
            OR try_strptime(x.utcDate, '%Y-%m-%dT%H:%M:%SZ') IS NULL)), 0)) AS BIGINT) AS invalid_kickoffs,
       CAST(sum(CASE WHEN competition_code IS NOT NULL AND competition_code NOT IN (SELECT code FROM leagues) THEN 1 ELSE 0 END) AS BIGINT) AS unknown_code_envelopes
FROM raw_envelopes GROUP BY source_file
