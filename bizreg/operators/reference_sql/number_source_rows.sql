-- layered
SELECT lg_st_code, state, lg_dt_code, district, pincode, registration_date, enterprise_name,
       communication_address, activities, _run_id, _batch_id, _source_offset, _ingested_at, source_row_number
FROM numbered
