-- Landed rows that cannot be used, with the first reason that applies.
WITH r AS (
  SELECT landing_id, method,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.request') END, '') <> 'OBJECT' AS bad,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.response.error') END AS err_type,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.response.error') END AS err_text,
         row_number() OVER (PARTITION BY method, payload ORDER BY fetched_at, landing_id) > 1 AS rep
  FROM api_landing
),
c AS (
  SELECT landing_id, method,
         CASE WHEN bad THEN 'unparseable' WHEN err_type IS NOT NULL THEN 'error' WHEN rep THEN 'repeat' END AS reason,
         CASE WHEN NOT bad AND err_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(err_text AS INTEGER)
              WHEN NOT bad AND err_type = 'VARCHAR' AND regexp_full_match(err_text, '-?[0-9]+') THEN TRY_CAST(err_text AS INTEGER)
         END AS code
  FROM r
)
SELECT landing_id, method, reason, CASE WHEN reason = 'error' THEN code END AS error_code
FROM c WHERE reason IS NOT NULL
