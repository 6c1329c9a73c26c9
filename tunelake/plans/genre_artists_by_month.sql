-- Distinct artist ids heard per month, by stored genre flag.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
na AS (
  SELECT artist_mbid, is_metal FROM (
    SELECT artist_mbid, is_metal,
           row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_mbid IS NOT NULL AND artist_mbid <> '') WHERE rn = 1
),
p AS (
  SELECT CAST(date_trunc('month', make_timestamp(plays.time_utc * 1000000)) AS DATE) AS month,
         plays.artist_mbid, na.is_metal
  FROM plays LEFT JOIN na ON plays.artist_mbid = na.artist_mbid
),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM p)
)
SELECT span.month,
       CAST(count(DISTINCT p.artist_mbid) FILTER (WHERE p.is_metal) AS BIGINT) AS genre,
       CAST(count(DISTINCT p.artist_mbid) FILTER (WHERE NOT p.is_metal) AS BIGINT) AS other
FROM span LEFT JOIN p ON p.month = span.month
GROUP BY span.month
