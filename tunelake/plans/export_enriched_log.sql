-- Enriched log lines of the distinct plays after time 0.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc > 0),
tg AS (
  SELECT artist_mbid, list_sort(array_agg(DISTINCT tag)) AS tags FROM artist_tags
  WHERE artist_mbid IS NOT NULL AND artist_mbid <> '' AND tag IS NOT NULL GROUP BY artist_mbid
),
na AS (
  SELECT artist_mbid, is_metal FROM (
    SELECT artist_mbid, is_metal,
           row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_mbid IS NOT NULL AND artist_mbid <> '') WHERE rn = 1
),
nt AS (
  SELECT track_mbid, duration, listeners, track_name FROM (
    SELECT track_mbid, duration, listeners, track_name,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
),
e AS (
  SELECT p.time_utc, p.artist_name, p.album_name, coalesce(nt.track_name, p.track_name) AS track_name,
         coalesce(array_to_string(tg.tags, ','), '') AS tags, nt.duration, nt.listeners, na.is_metal
  FROM plays p LEFT JOIN tg ON tg.artist_mbid = p.artist_mbid
               LEFT JOIN na ON na.artist_mbid = p.artist_mbid
               LEFT JOIN nt ON nt.track_mbid = p.track_mbid
)
SELECT CAST(time_utc AS VARCHAR)
       || ' artist_name="' || coalesce(replace(replace(replace(artist_name, '\', '\\'), '"', '\"'), chr(10), '\n'), '') || '"'
       || ' album_name="' || coalesce(replace(replace(replace(album_name, '\', '\\'), '"', '\"'), chr(10), '\n'), '') || '"'
       || ' tags="' || coalesce(replace(replace(replace(tags, '\', '\\'), '"', '\"'), chr(10), '\n'), '') || '"'
       || ' duration=' || coalesce(CAST(duration AS VARCHAR), '')
       || ' listeners=' || coalesce(CAST(listeners AS VARCHAR), '')
       || ' track_name="' || coalesce(replace(replace(replace(track_name, '\', '\\'), '"', '\"'), chr(10), '\n'), '') || '"'
       || ' is_metal=' || CASE WHEN is_metal THEN 'true' WHEN NOT is_metal THEN 'false' ELSE '' END AS line
FROM e
