-- Extraction window of each request: the UTC day of the fetch and the next.
SELECT response_id,
       strftime(CAST(timezone('UTC', fetched_at) AS DATE), '%Y-%m-%d') AS window_from,
       strftime(CAST(timezone('UTC', fetched_at) AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d') AS window_to
FROM api_responses
