-- Distinct timed plays with their artist id's sorted distinct tags, track details and genre flag.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
tg AS (
  SELECT artist_mbid, list_sort(array_agg(DISTINCT tag)) AS tags FROM artist_tags
  WHERE artist_mbid IS NOT NULL AND artist_mbid <> '' AND tag IS NOT NULL GROUP BY artist_mbid
),
na AS (
  SELECT artist_mbid, is_metal FROM (
    SELECT artist_mbid, is_metal,
           row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_mbid IS NOT NULL AND artist_mbid <> '') WHERE rn = 1
),
nt AS (
  SELECT track_mbid, duration, listeners, track_name FROM (
    SELECT track_mbid, duration, listeners, track_name,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
)
SELECT p.time_utc, p.artist_mbid, p.artist_name, p.track_mbid, coalesce(nt.track_name, p.track_name) AS track_name,
       p.album_mbid, p.album_name, tg.tags, nt.duration, nt.listeners, na.is_metal
FROM plays p LEFT JOIN tg ON tg.artist_mbid = p.artist_mbid
             LEFT JOIN na ON na.artist_mbid = p.artist_mbid
             LEFT JOIN nt ON nt.track_mbid = p.track_mbid
