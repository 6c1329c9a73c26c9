-- UTC years that have timed plays, newest first.
SELECT DISTINCT CAST(year(make_timestamp(time_utc * 1000000)) AS INTEGER) AS yr
FROM track_history WHERE time_utc IS NOT NULL
ORDER BY yr DESC
