-- Windows of days whose newest answer failed, per competition and season.
WITH answers AS (
  SELECT competition_code, season, fetched_at,
         coalesce(status_code = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok,
         CAST(unnest(generate_series(CAST(try_strptime(date_from, '%Y-%m-%d') AS DATE),
                                     CAST(try_strptime(date_to, '%Y-%m-%d') AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM api_responses
  WHERE regexp_full_match(date_from, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(date_to, '\d{4}-\d{2}-\d{2}')
), deciding AS (
  SELECT competition_code, season, day, fetched_at, bool_or(ok) AS ok
  FROM answers GROUP BY competition_code, season, day, fetched_at
  QUALIFY row_number() OVER (PARTITION BY competition_code, season, day ORDER BY fetched_at DESC) = 1
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY competition_code, season ORDER BY day) AS INTEGER) AS run
  FROM deciding WHERE NOT ok
)
SELECT competition_code, season, strftime(min(day), '%Y-%m-%d') AS date_from, strftime(max(day), '%Y-%m-%d') AS date_to,
       count(*) AS days, max(fetched_at) AS last_failed_at
FROM runs GROUP BY competition_code, season, run
