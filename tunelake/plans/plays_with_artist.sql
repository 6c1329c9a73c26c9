-- The hundred newest timed plays with the newest artist row's attributes for their artist id.
WITH newest AS (
  SELECT * FROM track_history WHERE time_utc IS NOT NULL ORDER BY time_utc DESC NULLS LAST, artist_mbid DESC NULLS LAST, artist_name DESC NULLS LAST, track_mbid DESC NULLS LAST, track_name DESC NULLS LAST, album_mbid DESC NULLS LAST, album_name DESC NULLS LAST LIMIT 100
),
na AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_mbid IS NOT NULL AND artist_mbid <> '') WHERE rn = 1
)
SELECT newest.time_utc, newest.artist_mbid, newest.artist_name, newest.track_mbid, newest.track_name,
       newest.album_mbid, newest.album_name, na.listeners, na.playcount, na.placeformed, na.yearformed,
       na.yearfrom, na.yearto, na.image, na.is_metal
FROM newest LEFT JOIN na ON newest.artist_mbid = na.artist_mbid
ORDER BY newest.time_utc DESC NULLS LAST, newest.artist_mbid DESC NULLS LAST, newest.artist_name DESC NULLS LAST,
         newest.track_mbid DESC NULLS LAST, newest.track_name DESC NULLS LAST, newest.album_mbid DESC NULLS LAST,
         newest.album_name DESC NULLS LAST
