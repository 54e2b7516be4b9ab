-- The day of each league's greatest drift from its average goals per match.
WITH totals AS (
  SELECT league_name, CAST(sum(total_goals) AS BIGINT) AS g, CAST(sum(total_matches) AS BIGINT) AS n FROM league_day_stats GROUP BY league_name
), drifts AS (
  SELECT t.league_name, t.g, t.n, d.match_day,
         (SELECT CAST(sum(e.total_goals) AS BIGINT) FROM league_day_stats e
          WHERE e.league_name IS NOT DISTINCT FROM d.league_name AND e.match_day <= d.match_day) AS goals,
         (SELECT CAST(sum(e.total_matches) AS BIGINT) FROM league_day_stats e
          WHERE e.league_name IS NOT DISTINCT FROM d.league_name AND e.match_day <= d.match_day) AS matches
  FROM league_day_stats d JOIN totals t ON t.league_name IS NOT DISTINCT FROM d.league_name
), turns AS (
  SELECT *, abs(goals * n - matches * g) AS drift FROM drifts WHERE n > 0
  QUALIFY row_number() OVER (PARTITION BY league_name ORDER BY drift DESC, match_day) = 1
)
SELECT league_name,
       (SELECT min(d.match_day) FROM league_day_stats d
        WHERE d.league_name IS NOT DISTINCT FROM t.league_name AND d.match_day > t.match_day) AS shift_day,
       CASE WHEN matches <> 0 THEN goals / matches END AS avg_before,
       CASE WHEN n <> matches THEN (g - goals) / (n - matches) END AS avg_after,
       drift / n / sqrt(g) AS strength, drift / n / sqrt(g) > 1.36 AS significant
FROM turns t WHERE drift > 0
