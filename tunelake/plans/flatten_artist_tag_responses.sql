-- One row per tag with a string name in each usable artist lookup, keyed by the request.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'artist_info' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
items AS (
  SELECT landing_id, payload, i + 1 AS pos, json_extract(payload, '$.response.tags.tag[' || i || ']') AS el FROM (
    SELECT landing_id, payload, unnest(range(CAST(json_array_length(payload, '$.response.tags.tag') AS BIGINT))) AS i
    FROM l WHERE json_type(payload, '$.response.tags.tag') = 'ARRAY')
  UNION ALL
  SELECT landing_id, payload, 1, json_extract(payload, '$.response.tags.tag') FROM l
  WHERE json_type(payload, '$.response.tags.tag') NOT IN ('ARRAY', 'NULL')
)
SELECT landing_id, CAST(pos AS INTEGER) AS tag_no,
       nullif(CASE WHEN json_type(payload, '$.request.artist_mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_mbid') END, '') AS artist_mbid,
       CASE WHEN json_type(payload, '$.request.artist_name') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_name') END AS artist_name,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS tag
FROM items WHERE CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END IS NOT NULL
