-- Rows whose artist name starts with "the " in any case.
SELECT time_utc, artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name
FROM track_history WHERE lower(artist_name) LIKE 'the %'
