-- layered
, paired AS (
  SELECT r.lg_st_code, r.lg_dt_code, r.pincode AS raw_pincode, r.registration_date AS raw_date,
         r.activities AS raw_activities, b.state_code, b.district_code, b.pincode, b.registration_date,
         b.activities
  FROM numbered r JOIN bronze b
    ON r._batch_id = b.batch_id AND r._source_offset = b.source_offset AND r.source_row_number = b.source_row_number
       AND r._run_id = b.run_id
)
SELECT 'state_code' AS column_name, count(lg_st_code) AS raw_present,
       count(*) FILTER (WHERE lg_st_code IS NOT NULL AND state_code IS NULL) AS failed FROM paired
UNION ALL SELECT 'district_code', count(lg_dt_code),
       count(*) FILTER (WHERE lg_dt_code IS NOT NULL AND district_code IS NULL) FROM paired
UNION ALL SELECT 'pincode', count(raw_pincode),
       count(*) FILTER (WHERE raw_pincode IS NOT NULL AND pincode IS NULL) FROM paired
UNION ALL SELECT 'registration_date', count(raw_date),
       count(*) FILTER (WHERE raw_date IS NOT NULL AND registration_date IS NULL) FROM paired
UNION ALL SELECT 'activities', count(raw_activities),
       count(*) FILTER (WHERE raw_activities IS NOT NULL AND activities IS NULL) FROM paired
