-- The most played artist's distinct timed plays per month over its own first-to-last month.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
param AS (SELECT artist_name AS artist FROM plays WHERE artist_name IS NOT NULL GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1),
m AS (SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month FROM plays, param WHERE lower(plays.artist_name) = lower(param.artist)),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM m)
)
SELECT span.month, CAST(count(m.month) AS BIGINT) AS plays
FROM span LEFT JOIN m ON m.month = span.month
GROUP BY span.month
