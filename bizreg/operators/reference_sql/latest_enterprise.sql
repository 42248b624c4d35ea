-- layered
SELECT enterprise_name, state_code, district_code, registration_date, communication_address, pincode,
       run_id, batch_id, source_offset, ingested_at
FROM latest
