WITH plays AS (
    SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL
), starts AS (
    SELECT time_utc, artist_name,
           coalesce(time_utc - lag(time_utc) OVER (ORDER BY time_utc) > 1800, true) AS opens
    FROM plays
), numbered AS (
    SELECT time_utc, artist_name,
           sum(opens::int) OVER (ORDER BY time_utc RANGE UNBOUNDED PRECEDING) AS session
    FROM starts
)
SELECT to_timestamp(min(time_utc)) AS session_start,
       to_timestamp(max(time_utc)) AS session_end,
       count(*) AS plays,
       count(DISTINCT artist_name) AS artists
FROM numbered
GROUP BY session
