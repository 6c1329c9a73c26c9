-- Distinct timed plays per UTC month, months with plays only.
SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS plays
FROM (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL)
GROUP BY 1
