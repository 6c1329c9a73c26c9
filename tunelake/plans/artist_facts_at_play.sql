WITH plays AS (
    SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL
), known AS (
    SELECT p.*, a.listeners, a.playcount, a.is_metal, a.created_date AS known_since,
           row_number() OVER (
               PARTITION BY p.time_utc, p.artist_mbid, p.artist_name, p.track_mbid, p.track_name, p.album_mbid, p.album_name
               ORDER BY a.created_date DESC NULLS LAST, a.id DESC
           ) AS newest
    FROM plays p
    LEFT JOIN artist a
      ON a.artist_mbid = p.artist_mbid AND p.artist_mbid <> ''
     AND epoch_us(a.created_date) <= p.time_utc * 1000000
)
SELECT * EXCLUDE (newest) FROM known WHERE newest = 1
