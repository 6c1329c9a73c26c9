-- The track details table as it reads back from the lookup file: empty text becomes NULL.
SELECT id, nullif(track_mbid, '') AS track_mbid, nullif(track_name, '') AS track_name,
       nullif(artist_name, '') AS artist_name, duration, listeners, playcount, my_playcount, my_listen_duration,
       CAST(created_date AS TIMESTAMP) AS created_date
FROM track_details
