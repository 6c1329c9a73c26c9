-- Artist names played directly after the most played artist, over the global chronological order.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
param AS (SELECT artist_name AS artist FROM plays WHERE artist_name IS NOT NULL GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1),
seq AS (SELECT artist_name, lead(artist_name) OVER (ORDER BY time_utc ASC NULLS FIRST, artist_mbid ASC NULLS FIRST, artist_name ASC NULLS FIRST, track_mbid ASC NULLS FIRST, track_name ASC NULLS FIRST, album_mbid ASC NULLS FIRST, album_name ASC NULLS FIRST) AS other FROM plays)
SELECT seq.other AS artist_name, CAST(count(*) AS BIGINT) AS plays
FROM seq, param
WHERE lower(seq.artist_name) = lower(param.artist) AND seq.other IS NOT NULL AND seq.other <> seq.artist_name
GROUP BY seq.other
