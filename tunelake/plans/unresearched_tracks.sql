-- Distinct (id, artist, track) of played tracks whose id has no track details row.
SELECT DISTINCT h.track_mbid, h.artist_name, h.track_name
FROM track_history h
WHERE h.track_mbid IS NOT NULL AND h.track_mbid <> ''
  AND NOT EXISTS (SELECT 1 FROM track_details d WHERE d.track_mbid = h.track_mbid)
