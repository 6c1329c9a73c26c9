-- Every history row, a missing artist id filled when the exact name resolves to exactly one id.
WITH resolved AS (
  SELECT artist_name, min(artist_mbid) AS id FROM artist
  WHERE artist_name IS NOT NULL AND artist_mbid IS NOT NULL AND artist_mbid <> ''
  GROUP BY artist_name HAVING count(DISTINCT artist_mbid) = 1
)
SELECT h.time_utc,
       CASE WHEN (h.artist_mbid IS NULL OR h.artist_mbid = '') AND r.id IS NOT NULL THEN r.id ELSE h.artist_mbid END AS artist_mbid,
       h.artist_name, h.track_mbid, h.track_name, h.album_mbid, h.album_name
FROM track_history h LEFT JOIN resolved r ON r.artist_name = h.artist_name
