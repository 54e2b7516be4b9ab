-- Season a request asks for: the year, minus one for the Champions League code.
SELECT response_id, competition_code,
       CAST(year(timezone('UTC', fetched_at)) - CASE WHEN competition_code = 'CL' THEN 1 ELSE 0 END AS BIGINT)
         AS season_calc
FROM api_responses
