-- One row per object item of each usable recent-tracks page.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'recent_tracks' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
items AS (
  SELECT landing_id, payload, i + 1 AS pos, json_extract(payload, '$.response[' || i || ']') AS item FROM (
    SELECT landing_id, payload, unnest(range(CAST(json_array_length(payload, '$.response') AS BIGINT))) AS i
    FROM l WHERE json_type(payload, '$.response') = 'ARRAY')
  UNION ALL
  SELECT landing_id, payload, 1, json_extract(payload, '$.response') FROM l
  WHERE json_type(payload, '$.response') NOT IN ('ARRAY', 'NULL')
)
SELECT landing_id, CAST(pos AS INTEGER) AS item_no,
       CASE WHEN regexp_full_match(CASE WHEN json_type(item, '$.date.uts') = 'VARCHAR' THEN json_extract_string(item, '$.date.uts') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(item, '$.date.uts') = 'VARCHAR' THEN json_extract_string(item, '$.date.uts') END AS BIGINT) END AS time_utc,
       nullif(CASE WHEN json_type(item, '$.artist.mbid') = 'VARCHAR' THEN json_extract_string(item, '$.artist.mbid') END, '') AS artist_mbid,
       CASE WHEN json_type(item, '$.artist.content') = 'VARCHAR' THEN json_extract_string(item, '$.artist.content') END AS artist_name,
       nullif(CASE WHEN json_type(item, '$.mbid') = 'VARCHAR' THEN json_extract_string(item, '$.mbid') END, '') AS track_mbid,
       CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN json_extract_string(item, '$.name') END AS track_name,
       nullif(CASE WHEN json_type(item, '$.album.mbid') = 'VARCHAR' THEN json_extract_string(item, '$.album.mbid') END, '') AS album_mbid,
       CASE WHEN json_type(item, '$.album.content') = 'VARCHAR' THEN json_extract_string(item, '$.album.content') END AS album_name
FROM items WHERE json_type(item) = 'OBJECT'
