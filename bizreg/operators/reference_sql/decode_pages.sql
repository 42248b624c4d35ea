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
, usable AS (
  SELECT fetch_id, state, request_offset, coalesce(TRY_CAST(json_extract(doc, '$.total') AS BIGINT), 0) AS total,
         CASE WHEN json_type(doc, '$.records') = 'ARRAY' THEN CAST(json_extract(doc, '$.records') AS JSON[]) END AS recs
  FROM judged WHERE verdict IN ('OK', 'SHORT_PAGE')
),
exploded AS (
  SELECT fetch_id, state, request_offset, total, CAST(pos - 1 AS INTEGER) AS position, recs[pos] AS rec
  FROM (SELECT *, unnest(generate_series(1, len(recs))) AS pos FROM usable WHERE recs IS NOT NULL)
)
SELECT fetch_id, state, request_offset, total, position,
       coalesce(json_extract_string(rec, '$.LG_ST_Code'), '') AS lg_st_code,
       coalesce(json_extract_string(rec, '$.State'), '') AS state_field,
       coalesce(json_extract_string(rec, '$.LG_DT_Code'), '') AS lg_dt_code,
       coalesce(json_extract_string(rec, '$.District'), '') AS district,
       coalesce(json_extract_string(rec, '$.Pincode'), '') AS pincode,
       coalesce(json_extract_string(rec, '$.RegistrationDate'), '') AS registrationdate,
       coalesce(json_extract_string(rec, '$.EnterpriseName'), '') AS enterprisename,
       coalesce(json_extract_string(rec, '$.CommunicationAddress'), '') AS communicationaddress,
       coalesce(json_extract_string(rec, '$.Activities'), '') AS activities
FROM exploded
