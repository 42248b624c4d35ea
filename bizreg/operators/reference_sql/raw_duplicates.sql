WITH per_record AS (
  SELECT _run_id, _batch_id, count(*) AS n, count(DISTINCT _ingested_at) AS record_loads
  FROM raw_registrations
  GROUP BY _run_id, _batch_id, lg_st_code, state, lg_dt_code, district, pincode, registration_date, enterprise_name,
           communication_address, activities
)
SELECT _run_id AS run_id, _batch_id AS batch_id, CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS distinct_records,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(record_loads) AS BIGINT) AS loads
FROM per_record GROUP BY _run_id, _batch_id
