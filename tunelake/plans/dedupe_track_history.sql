-- Distinct play rows, NULLs equal, untimed rows kept.
SELECT DISTINCT time_utc, artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name FROM track_history
