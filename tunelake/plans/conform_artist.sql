-- Artist rows with empty text as NULL and a missing genre flag as false.
SELECT id, nullif(artist_mbid, '') AS artist_mbid, nullif(artist_name, '') AS artist_name, listeners, playcount,
       nullif(placeformed, '') AS placeformed, yearformed, yearfrom, yearto, nullif(image, '') AS image,
       CAST(created_date AS TIMESTAMP) AS created_date, coalesce(is_metal, false) AS is_metal
FROM artist
