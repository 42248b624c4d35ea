-- layered
, valid_raw AS (
  SELECT v.*, n.activities AS raw_activities
  FROM valid v JOIN numbered n
    ON n._run_id = v.run_id AND n._batch_id = v.batch_id AND n._source_offset = v.source_offset
   AND n.source_row_number = v.source_row_number
),
snap AS (
  SELECT run_id,
         md5(concat_ws('|', coalesce(enterprise_name, ''), coalesce(CAST(state_code AS VARCHAR), ''),
                       coalesce(CAST(district_code AS VARCHAR), ''),
                       coalesce(CAST(registration_date AS VARCHAR), ''))) AS enterprise_key,
         communication_address, raw_activities
  FROM valid_raw
  QUALIFY row_number() OVER (PARTITION BY run_id, enterprise_name, state_code, district_code, registration_date
                             ORDER BY ingested_at DESC, source_offset DESC, batch_id DESC, source_row_number DESC) = 1
),
b AS (SELECT * FROM snap WHERE run_id = '20261001T013000Z_3f9a1c2e'),
a AS (SELECT * FROM snap WHERE run_id = '20261015T013000Z_b71d04a9')
SELECT b.enterprise_key, b.communication_address AS address_before, a.communication_address AS address_after,
       a.raw_activities IS DISTINCT FROM b.raw_activities AS activities_changed
FROM b JOIN a ON a.enterprise_key = b.enterprise_key
WHERE a.communication_address IS DISTINCT FROM b.communication_address
   OR a.raw_activities IS DISTINCT FROM b.raw_activities
