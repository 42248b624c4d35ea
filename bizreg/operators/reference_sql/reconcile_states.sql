WITH resolved AS (
  SELECT batch_id, run_id, state, "offset", record_count, batch_file, checksum, 'SUCCESS' AS status, persisted_at
  FROM batch_manifest c
  WHERE run_id = '20261015T013000Z_b71d04a9' AND upper(status) = 'SUCCESS'
    AND NOT EXISTS (SELECT 1 FROM batch_manifest WHERE run_id = '20261015T013000Z_b71d04a9' AND upper(status) = 'SUCCESS'
                    AND (batch_id IS NULL OR batch_id = ''))
    AND NOT EXISTS (SELECT 1 FROM batch_manifest WHERE run_id = '20261015T013000Z_b71d04a9' AND upper(status) = 'SUCCESS'
                    GROUP BY batch_id
                    HAVING count(DISTINCT coalesce(checksum, '<null>') || '|' || coalesce(batch_file, '<null>')) > 1)
  QUALIFY row_number() OVER (PARTITION BY batch_id
                             ORDER BY persisted_at DESC NULLS LAST, record_count DESC, "offset" DESC, state DESC) = 1
),
landed AS (SELECT state, sum(record_count) AS actual, max("offset" + record_count) AS next_offset
           FROM resolved GROUP BY state),
rows AS (
  SELECT c.run_id, c.state, c.total_records AS expected, CAST(coalesce(l.actual, 0) AS BIGINT) AS actual,
         CAST(coalesce(l.next_offset, 0) AS BIGINT) AS next_offset
  FROM state_checkpoints c LEFT JOIN landed l ON c.state = l.state WHERE c.run_id = '20261015T013000Z_b71d04a9'
)
SELECT run_id, state, expected, actual, actual - expected AS difference, next_offset,
       CASE WHEN expected IS NULL OR actual < expected THEN 'FAILED'
            WHEN actual > expected THEN 'PASSED_WITH_GROWTH' ELSE 'PASSED' END AS status,
       CASE WHEN expected IS NULL THEN 'MissingAPITotal' WHEN actual < expected THEN 'RecordCountMismatch' END AS reason
FROM rows
