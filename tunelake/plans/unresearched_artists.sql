-- Distinct (id, name) pairs of the history unknown to the artist table by id and by name.
SELECT DISTINCT nullif(h.artist_mbid, '') AS artist_mbid, h.artist_name
FROM track_history h
WHERE NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_mbid = nullif(h.artist_mbid, ''))
  AND NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_name = h.artist_name)
