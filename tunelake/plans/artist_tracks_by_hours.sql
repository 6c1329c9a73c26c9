-- The most played artist's tracks by name with hours and the m:ss length of the latest play with a duration.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
param AS (SELECT artist_name AS artist FROM plays WHERE artist_name IS NOT NULL GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1),
nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
),
mine AS (
  SELECT plays.*, nt.duration
  FROM plays JOIN param ON lower(plays.artist_name) = lower(param.artist)
  LEFT JOIN nt ON plays.track_mbid = nt.track_mbid
  WHERE plays.track_name IS NOT NULL
),
latest AS (
  SELECT track_name, duration FROM (
    SELECT track_name, duration, row_number() OVER (PARTITION BY track_name ORDER BY time_utc DESC NULLS LAST, artist_mbid DESC NULLS LAST, artist_name DESC NULLS LAST, track_mbid DESC NULLS LAST, track_name DESC NULLS LAST, album_mbid DESC NULLS LAST, album_name DESC NULLS LAST) AS rn
    FROM mine WHERE duration IS NOT NULL) WHERE rn = 1
),
agg AS (SELECT track_name, CAST(sum(duration) AS BIGINT) / 3600000.0::DOUBLE AS hours FROM mine GROUP BY track_name)
SELECT agg.track_name, agg.hours,
       CAST((latest.duration // 1000) // 60 AS VARCHAR) || ':' || lpad(CAST((latest.duration // 1000) % 60 AS VARCHAR), 2, '0') AS length
FROM agg LEFT JOIN latest ON latest.track_name = agg.track_name
ORDER BY hours DESC NULLS LAST, track_name
