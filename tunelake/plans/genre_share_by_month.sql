-- Share of each month's distinct timed plays whose artist id's newest artist row is flagged.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
na AS (
  SELECT artist_mbid, is_metal FROM (
    SELECT artist_mbid, is_metal,
           row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_mbid IS NOT NULL AND artist_mbid <> '') WHERE rn = 1
),
p AS (
  SELECT CAST(date_trunc('month', make_timestamp(plays.time_utc * 1000000)) AS DATE) AS month, na.is_metal
  FROM plays LEFT JOIN na ON plays.artist_mbid = na.artist_mbid
),
span AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM p)
),
agg AS (SELECT month, count(*) FILTER (WHERE is_metal) AS g, count(*) AS t FROM p GROUP BY month)
SELECT span.month, 100.0::DOUBLE * agg.g / agg.t AS share_pct
FROM span LEFT JOIN agg ON agg.month = span.month
