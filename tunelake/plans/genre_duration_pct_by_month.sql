-- Genre and other listening time as percentages of the month's flagged listening time.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
na AS (
  SELECT artist_mbid, is_metal FROM (
    SELECT artist_mbid, is_metal,
           row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_mbid IS NOT NULL AND artist_mbid <> '') WHERE rn = 1
),
nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
),
p AS (
  SELECT CAST(date_trunc('month', make_timestamp(plays.time_utc * 1000000)) AS DATE) AS month,
         na.is_metal, nt.duration
  FROM plays LEFT JOIN na ON plays.artist_mbid = na.artist_mbid
             LEFT JOIN nt ON plays.track_mbid = nt.track_mbid
),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM p)
),
s AS (
  SELECT span.month,
         CAST(sum(p.duration) FILTER (WHERE p.is_metal) AS BIGINT) AS g,
         CAST(sum(p.duration) FILTER (WHERE NOT p.is_metal) AS BIGINT) AS o
  FROM span LEFT JOIN p ON p.month = span.month
  GROUP BY span.month
),
t AS (SELECT *, CASE WHEN g IS NULL AND o IS NULL THEN NULL ELSE coalesce(g, 0) + coalesce(o, 0) END AS total FROM s)
SELECT month,
       CASE WHEN total = 0 THEN NULL ELSE 100.0::DOUBLE * g / total END AS genre_pct,
       CASE WHEN total = 0 THEN NULL ELSE 100.0::DOUBLE * o / total END AS other_pct
FROM t
