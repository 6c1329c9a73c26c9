-- Timed plays, repeats kept, with the duration of the newest track_details row of their track id.
WITH nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
)
SELECT h.time_utc, h.artist_mbid, h.artist_name, h.track_mbid, h.track_name, h.album_mbid, h.album_name, nt.duration
FROM track_history h LEFT JOIN nt ON h.track_mbid = nt.track_mbid
WHERE h.time_utc IS NOT NULL
