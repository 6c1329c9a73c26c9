-- Unresearched tracks with the values of the latest usable lookup of their track id.
WITH todo AS (
  SELECT DISTINCT h.track_mbid, h.artist_name, h.track_name FROM track_history h
  WHERE h.track_mbid IS NOT NULL AND h.track_mbid <> ''
    AND NOT EXISTS (SELECT 1 FROM track_details d WHERE d.track_mbid = h.track_mbid)
),
l AS (
  SELECT landing_id, fetched_at, payload, nullif(CASE WHEN json_type(payload, '$.request.track_mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.request.track_mbid') END, '') AS req_mbid
  FROM api_landing
  WHERE method = 'track_info' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY req_mbid ORDER BY fetched_at DESC, landing_id DESC) AS rn
    FROM l WHERE req_mbid IS NOT NULL)
  WHERE rn = 1
),
v AS (
  SELECT todo.track_mbid, todo.artist_name, todo.track_name,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.duration') = 'VARCHAR' THEN json_extract_string(payload, '$.response.duration') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.duration') = 'VARCHAR' THEN json_extract_string(payload, '$.response.duration') END AS BIGINT) END AS duration,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.listeners') = 'VARCHAR' THEN json_extract_string(payload, '$.response.listeners') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.listeners') = 'VARCHAR' THEN json_extract_string(payload, '$.response.listeners') END AS BIGINT) END AS listeners,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.playcount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.playcount') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.playcount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.playcount') END AS BIGINT) END AS playcount,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.userplaycount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.userplaycount') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.userplaycount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.userplaycount') END AS BIGINT) END AS my_playcount
  FROM todo JOIN latest ON latest.req_mbid = todo.track_mbid
)
SELECT *, my_playcount * duration AS my_listen_duration FROM v
