-- API fetch outcomes per competition and UTC day.
WITH r AS (
  SELECT competition_code, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
         CASE WHEN status_code IS NULL THEN 'connection_error'
              WHEN status_code = 429 THEN 'rate_limited'
              WHEN status_code <> 200 THEN 'other_error'
              WHEN body IS NULL OR try(json_type(body::JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
              WHEN coalesce(json_array_length(json_extract(body, '$.matches')), 0) > 0
                   AND json_type(json_extract(body, '$.matches')) = 'ARRAY' THEN 'ok_with_matches'
              ELSE 'ok_empty' END AS c
  FROM api_responses
)
SELECT competition_code, fetch_date, count(*) AS attempts,
       count(*) FILTER (WHERE c = 'ok_with_matches') AS ok_with_matches,
       count(*) FILTER (WHERE c = 'ok_empty') AS ok_empty,
       count(*) FILTER (WHERE c = 'unreadable') AS unreadable,
       count(*) FILTER (WHERE c = 'rate_limited') AS rate_limited,
       count(*) FILTER (WHERE c = 'other_error') AS other_error,
       count(*) FILTER (WHERE c = 'connection_error') AS connection_error
FROM r GROUP BY ALL
