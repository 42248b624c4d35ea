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
)
SELECT * FROM resolved
