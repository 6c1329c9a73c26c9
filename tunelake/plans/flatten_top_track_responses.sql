-- One row per object element of each usable top-tracks lookup.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'top_tracks' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
items AS (
  SELECT landing_id, payload, i + 1 AS pos, json_extract(payload, '$.response[' || i || ']') AS el FROM (
    SELECT landing_id, payload, unnest(range(CAST(json_array_length(payload, '$.response') AS BIGINT))) AS i
    FROM l WHERE json_type(payload, '$.response') = 'ARRAY')
  UNION ALL
  SELECT landing_id, payload, 1, json_extract(payload, '$.response') FROM l
  WHERE json_type(payload, '$.response') NOT IN ('ARRAY', 'NULL')
)
SELECT landing_id, CAST(pos AS INTEGER) AS item_no,
       nullif(CASE WHEN json_type(payload, '$.request.artist_mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_mbid') END, '') AS artist_mbid,
       CASE WHEN json_type(payload, '$.request.artist_name') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_name') END AS artist_name,
       CASE WHEN regexp_full_match(CASE WHEN json_type(el, '$.rank') = 'VARCHAR' THEN json_extract_string(el, '$.rank') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(el, '$.rank') = 'VARCHAR' THEN json_extract_string(el, '$.rank') END AS INTEGER) END AS rank,
       CASE WHEN regexp_full_match(CASE WHEN json_type(el, '$.playcount') = 'VARCHAR' THEN json_extract_string(el, '$.playcount') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(el, '$.playcount') = 'VARCHAR' THEN json_extract_string(el, '$.playcount') END AS BIGINT) END AS playcount
FROM items WHERE json_type(el) = 'OBJECT'
