-- One (tag_a, tag_b) edge per string element of each usable similar-tag lookup.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'similar_tags' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
items AS (
  SELECT landing_id, payload, i + 1 AS pos, json_extract(payload, '$.response[' || i || ']') AS el FROM (
    SELECT landing_id, payload, unnest(range(CAST(json_array_length(payload, '$.response') AS BIGINT))) AS i
    FROM l WHERE json_type(payload, '$.response') = 'ARRAY')
  UNION ALL
  SELECT landing_id, payload, 1, json_extract(payload, '$.response') FROM l
  WHERE json_type(payload, '$.response') NOT IN ('ARRAY', 'NULL')
)
SELECT landing_id, CAST(pos AS INTEGER) AS edge_no,
       CASE WHEN json_type(payload, '$.request.tag') = 'VARCHAR' THEN json_extract_string(payload, '$.request.tag') END AS tag_a,
       CASE WHEN json_type(el, '$') = 'VARCHAR' THEN json_extract_string(el, '$') END AS tag_b
FROM items WHERE CASE WHEN json_type(el, '$') = 'VARCHAR' THEN json_extract_string(el, '$') END IS NOT NULL
