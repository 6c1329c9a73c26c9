-- Each known artist id's distinct tags, comma-joined in code point order.
WITH tg AS (
  SELECT artist_mbid, list_sort(array_agg(DISTINCT tag)) AS tags FROM artist_tags
  WHERE artist_mbid IS NOT NULL AND artist_mbid <> '' AND tag IS NOT NULL GROUP BY artist_mbid
)
SELECT artist_mbid, array_to_string(tags, ',') AS tags FROM tg
