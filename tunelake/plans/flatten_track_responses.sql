-- One track-details row per usable track lookup, keyed by the request.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'track_info' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
t AS (
  SELECT landing_id,
         nullif(CASE WHEN json_type(payload, '$.request.track_mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.request.track_mbid') END, '') AS track_mbid,
         CASE WHEN json_type(payload, '$.request.track_name') = 'VARCHAR' THEN json_extract_string(payload, '$.request.track_name') END AS track_name,
         CASE WHEN json_type(payload, '$.request.artist_name') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_name') END AS artist_name,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.duration') = 'VARCHAR' THEN json_extract_string(payload, '$.response.duration') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.duration') = 'VARCHAR' THEN json_extract_string(payload, '$.response.duration') END AS BIGINT) END AS duration,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.listeners') = 'VARCHAR' THEN json_extract_string(payload, '$.response.listeners') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.listeners') = 'VARCHAR' THEN json_extract_string(payload, '$.response.listeners') END AS BIGINT) END AS listeners,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.playcount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.playcount') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.playcount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.playcount') END AS BIGINT) END AS playcount,
         CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.userplaycount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.userplaycount') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.userplaycount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.userplaycount') END AS BIGINT) END AS my_playcount
  FROM l
)
SELECT *, my_playcount * duration AS my_listen_duration FROM t
