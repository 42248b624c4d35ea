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
prof AS (
  SELECT _batch_id, count(*) AS raw_rows, count(DISTINCT _source_file) AS source_files, min(_source_file) AS min_source_file,
         count(DISTINCT _source_offset) AS offsets, min(_source_offset) AS min_offset
  FROM raw_registrations WHERE _batch_id IN (SELECT batch_id FROM resolved) GROUP BY _batch_id
),
rec AS (
  SELECT r.batch_id, r.record_count, r.checksum, coalesce(p.raw_rows, 0) > 0 AS present,
         coalesce(p.raw_rows, 0) = r.record_count AND coalesce(p.source_files, 0) = 1 AND coalesce(p.offsets, 0) = 1
           AND coalesce(p.min_source_file = r.batch_file, false) AND coalesce(p.min_offset = r."offset", false) AS reconciled
  FROM resolved r LEFT JOIN prof p ON p._batch_id = r.batch_id
),
joined AS (
  SELECT rec.*, l.load_status AS ledger_status,
         coalesce(l.expected_rows = rec.record_count AND l.loaded_rows = rec.record_count
                  AND l.checksum = rec.checksum, false) AS matches
  FROM rec LEFT JOIN load_ledger l ON l.batch_id = rec.batch_id
)
SELECT batch_id, ledger_status, present, reconciled,
       CASE WHEN ledger_status = 'LOADED' AND NOT matches THEN 'FAIL'
            WHEN ledger_status = 'LOADED' AND reconciled THEN 'SKIP'
            WHEN ledger_status = 'LOADED' AND NOT present THEN 'FAIL'
            WHEN ledger_status = 'LOADING' AND NOT present THEN 'FAIL'
            WHEN present AND NOT reconciled THEN 'FAIL'
            WHEN ledger_status = 'LOADING' AND reconciled THEN 'ADOPT'
            WHEN (ledger_status IS NULL OR ledger_status = 'FAILED') AND reconciled THEN 'ADOPT'
            WHEN (ledger_status IS NULL OR ledger_status = 'FAILED') AND NOT present THEN 'LOAD'
            ELSE 'FAIL' END AS action
FROM joined
