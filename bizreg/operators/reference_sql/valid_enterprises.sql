-- layered
SELECT batch_id, source_offset, source_row_number, enterprise_name, state_code, district_code,
       registration_date, ingested_at
FROM valid
