-- Timed plays flagged stale when older than 9999 days before the newest stored play.
WITH w AS (SELECT max(time_utc) AS as_of FROM track_history)
SELECT time_utc, artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name,
       time_utc < w.as_of - 9999 * 86400 AS stale
FROM track_history, w WHERE time_utc IS NOT NULL
