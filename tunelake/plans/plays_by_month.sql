-- Plays per UTC month over distinct timed plays, empty months as 0.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month FROM plays),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM m)
)
SELECT span.month, CAST(count(m.month) AS BIGINT) AS plays
FROM span LEFT JOIN m ON m.month = span.month
GROUP BY span.month
