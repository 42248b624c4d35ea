WITH parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM api_pages
),
flags AS (
  SELECT *, doc IS NOT NULL AS good_json,
         coalesce(json_type(doc, '$.status') = 'VARCHAR' AND json_extract_string(doc, '$.status') = 'ok', false)
           AS ok_status
  FROM parsed
),
counted AS (
  SELECT *,
         CASE WHEN ok_status THEN CAST(coalesce(json_array_length(doc, '$.records'), 0) AS BIGINT) END AS record_count,
         CASE WHEN ok_status THEN coalesce(TRY_CAST(json_extract(doc, '$.total') AS BIGINT), 0) END AS total
  FROM flags
),
judged AS (
  SELECT *,
         CASE WHEN transport_code = 28 THEN 'TIMEOUT'
              WHEN transport_code <> 0 THEN 'CURL_REQUEST_FAILED'
              WHEN http_status = 429 THEN 'RATE_LIMITED'
              WHEN http_status IN (500, 502, 503, 504) THEN 'HTTP_5XX'
              WHEN http_status >= 400 THEN 'HTTP_CLIENT_ERROR'
              WHEN NOT good_json THEN 'INVALID_API_RESPONSE'
              WHEN NOT ok_status THEN 'API_RESPONSE_ERROR'
              WHEN record_count < request_limit AND request_offset + record_count < total THEN 'SHORT_PAGE'
              ELSE 'OK' END AS verdict
  FROM counted
)
SELECT fetch_id, verdict,
       verdict IN ('TIMEOUT', 'CURL_REQUEST_FAILED', 'RATE_LIMITED', 'HTTP_5XX', 'INVALID_API_RESPONSE',
                   'API_RESPONSE_ERROR', 'SHORT_PAGE') AS retryable,
       record_count, total
FROM judged
