-- The most played artist's listening hours per month; NULL in months without durations.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
param AS (SELECT artist_name AS artist FROM plays WHERE artist_name IS NOT NULL GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1),
nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
),
m AS (
  SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month, nt.duration
  FROM plays JOIN param ON lower(plays.artist_name) = lower(param.artist)
  LEFT JOIN nt ON plays.track_mbid = nt.track_mbid
),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM m)
)
SELECT span.month, CAST(sum(m.duration) AS BIGINT) / 3600000.0::DOUBLE AS hours
FROM span LEFT JOIN m ON m.month = span.month
GROUP BY span.month
