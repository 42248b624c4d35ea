numbered AS (
  SELECT *,
         CAST(row_number() OVER (
           PARTITION BY _run_id, _batch_id, _source_offset
           ORDER BY lg_st_code ASC NULLS LAST, state ASC NULLS LAST, lg_dt_code ASC NULLS LAST,
                    district ASC NULLS LAST, pincode ASC NULLS LAST, registration_date ASC NULLS LAST,
                    enterprise_name ASC NULLS LAST, communication_address ASC NULLS LAST,
                    activities ASC NULLS LAST) AS INTEGER) AS source_row_number
  FROM raw_registrations
),
bronze AS (
  SELECT
    CASE WHEN regexp_matches(trim(lg_st_code, ' '), '^[+-]?[0-9]+(\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(lg_st_code, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS state_code,
    trim(state, ' ') AS state_name,
    CASE WHEN regexp_matches(trim(lg_dt_code, ' '), '^[+-]?[0-9]+(\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(lg_dt_code, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS district_code,
    trim(district, ' ') AS district_name,
    lpad(CAST(TRY_CAST(round(TRY_CAST(trim(pincode, ' ') AS DOUBLE)) AS BIGINT) AS VARCHAR), 6, '0') AS pincode,
    CASE WHEN regexp_matches(trim(registration_date, ' '), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(trim(registration_date, ' '), '%d/%m/%Y') AS DATE) END AS registration_date,
    trim(enterprise_name, ' ') AS enterprise_name,
    trim(communication_address, ' ') AS communication_address,
    CASE WHEN json_valid(activities) THEN CAST(activities AS JSON) END AS activities,
    _run_id AS run_id, _batch_id AS batch_id, _source_file AS source_file,
    _source_offset AS source_offset, source_row_number, _ingested_at AS ingested_at,
    TIMESTAMPTZ '2026-11-20 00:00:00+00' AS bronze_loaded_at
  FROM numbered
),
valid AS (
  SELECT * FROM bronze
  WHERE enterprise_name IS NOT NULL AND enterprise_name <> ''
    AND strpos(enterprise_name, chr(10)) = 0
    AND regexp_matches(enterprise_name, '[A-Za-z]')
),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY enterprise_name, state_code, district_code, registration_date
    ORDER BY ingested_at DESC, source_offset DESC, batch_id DESC, source_row_number DESC) = 1
),
silver AS (
  SELECT
    md5(concat_ws('|', coalesce(enterprise_name, ''), coalesce(CAST(state_code AS VARCHAR), ''),
                  coalesce(CAST(district_code AS VARCHAR), ''),
                  coalesce(CAST(registration_date AS VARCHAR), ''))) AS enterprise_key,
    'IND' AS country, state_code, state_name, district_code, district_name, pincode,
    CAST(1 AS INTEGER) AS msme, registration_date, enterprise_name, communication_address, activities,
    run_id, batch_id, source_file, source_offset, ingested_at,
    TIMESTAMPTZ '2026-11-20 00:00:00+00' AS silver_loaded_at
  FROM latest
),
activity_arrays AS (
  SELECT enterprise_key, CAST(activities AS JSON[]) AS arr
  FROM silver WHERE json_type(activities) = 'ARRAY'
),
flat AS (
  SELECT enterprise_key, CAST(pos - 1 AS INTEGER) AS position,
         json_extract_string(arr[pos], '$.NIC5DigitId') AS nic_code,
         json_extract_string(arr[pos], '$.Description') AS nic_description
  FROM (SELECT enterprise_key, arr, unnest(generate_series(1, len(arr))) AS pos FROM activity_arrays)
  WHERE json_type(arr[pos]) = 'OBJECT' AND json_extract_string(arr[pos], '$.NIC5DigitId') IS NOT NULL
),
activities AS (
  SELECT md5(concat_ws('|', enterprise_key, nic_code)) AS activity_key, enterprise_key, nic_code,
         min(nic_description) AS nic_description,
         TIMESTAMPTZ '2026-11-20 00:00:00+00' AS silver_loaded_at
  FROM flat GROUP BY enterprise_key, nic_code
),
dim_enterprise AS (
  SELECT enterprise_key, country, msme, enterprise_name, communication_address, registration_date,
         state_code, state_name, district_code, district_name, pincode
  FROM silver
),
geography AS (
  SELECT md5(concat_ws('|', coalesce(CAST(state_code AS VARCHAR), ''), coalesce(CAST(district_code AS VARCHAR), ''),
                  coalesce(pincode, ''))) AS geo_key, *
  FROM (SELECT DISTINCT country, state_code, state_name, district_code, district_name, pincode FROM silver)
),
nic AS (
  SELECT md5(nic_code) AS nic_key, nic_code, min(nic_description) AS nic_description
  FROM activities GROUP BY nic_code
),
fact AS (
  SELECT s.enterprise_key AS registration_key, s.enterprise_key, g.geo_key, s.country, s.msme,
         s.registration_date, s.run_id, s.batch_id, s.ingested_at
  FROM silver s LEFT JOIN geography g
    ON s.state_code = g.state_code AND s.district_code = g.district_code AND s.pincode = g.pincode
),
bridge AS (
  SELECT a.enterprise_key, n.nic_key, a.nic_code, a.nic_description
  FROM activities a LEFT JOIN nic n ON a.nic_code = n.nic_code
),
standard_searches AS (
  SELECT 'name' AS search, 1 AS requested, d.* FROM dim_enterprise d WHERE lower(enterprise_name) LIKE '%traders%'
  UNION ALL SELECT 'wildcard', 7, d.* FROM dim_enterprise d WHERE lower(enterprise_name) LIKE '%50%%'
  UNION ALL SELECT 'state', 2, d.* FROM dim_enterprise d WHERE state_name = (
    SELECT state_name FROM dim_enterprise WHERE state_name IS NOT NULL GROUP BY state_name ORDER BY count(*) DESC, state_name LIMIT 1)
  UNION ALL SELECT 'code', 1, d.* FROM dim_enterprise d WHERE enterprise_key IN (
    SELECT enterprise_key FROM bridge WHERE nic_code = (
      SELECT nic_code FROM bridge GROUP BY nic_code ORDER BY count(*) DESC, nic_code LIMIT 1))
)
