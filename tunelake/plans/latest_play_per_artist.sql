-- The chronologically last distinct timed play of every artist name.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL)
SELECT time_utc, artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY time_utc DESC NULLS LAST, artist_mbid DESC NULLS LAST, artist_name DESC NULLS LAST, track_mbid DESC NULLS LAST, track_name DESC NULLS LAST, album_mbid DESC NULLS LAST, album_name DESC NULLS LAST) AS rn
  FROM plays WHERE artist_name IS NOT NULL) WHERE rn = 1
