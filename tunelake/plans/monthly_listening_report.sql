-- Per month: distinct timed plays, hours, distinct known artist ids and the genre share.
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
  SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month, plays.artist_mbid, na.is_metal, nt.duration
  FROM plays LEFT JOIN na ON plays.artist_mbid = na.artist_mbid
             LEFT JOIN nt ON plays.track_mbid = nt.track_mbid
),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM p)
)
SELECT span.month,
       CAST(count(p.month) AS BIGINT) AS plays,
       CAST(sum(p.duration) AS BIGINT) / 3600000.0::DOUBLE AS hours,
       CAST(count(DISTINCT p.artist_mbid) FILTER (WHERE p.artist_mbid <> '') AS BIGINT) AS artists,
       CASE WHEN count(p.month) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(p.month) FILTER (WHERE p.is_metal) / count(p.month) END AS share_pct
FROM span LEFT JOIN p ON p.month = span.month
GROUP BY span.month
