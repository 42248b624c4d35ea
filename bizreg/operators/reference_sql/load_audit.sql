WITH cands AS (SELECT * FROM batch_manifest WHERE upper(status) = 'SUCCESS'),
bad_runs AS (
  SELECT DISTINCT run_id FROM cands WHERE batch_id IS NULL OR batch_id = ''
  UNION
  SELECT run_id FROM cands GROUP BY run_id, batch_id
  HAVING count(DISTINCT coalesce(checksum, '<null>') || '|' || coalesce(batch_file, '<null>')) > 1
),
resolved AS (
  SELECT * FROM cands WHERE run_id NOT IN (SELECT run_id FROM bad_runs)
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_id
                             ORDER BY persisted_at DESC NULLS LAST, record_count DESC, "offset" DESC, state DESC) = 1
),
m AS (SELECT run_id, state, count(*) AS manifest_batches, sum(record_count) AS manifest_rows FROM resolved GROUP BY 1, 2),
l AS (SELECT run_id, state, count(*) FILTER (WHERE load_status = 'LOADED') AS ledger_loaded_batches,
             coalesce(sum(loaded_rows) FILTER (WHERE load_status = 'LOADED'), 0) AS ledger_loaded_rows,
             count(*) FILTER (WHERE load_status IS DISTINCT FROM 'LOADED') AS ledger_other_batches
      FROM load_ledger GROUP BY 1, 2),
r AS (SELECT _run_id AS run_id, _state AS state, count(DISTINCT _batch_id) AS raw_batches, count(*) AS raw_rows
      FROM raw_registrations GROUP BY 1, 2),
keys AS (SELECT run_id, state FROM m UNION SELECT run_id, state FROM l UNION SELECT run_id, state FROM r),
tot AS (
  SELECT k.run_id, k.state,
         CAST(coalesce(m.manifest_batches, 0) AS BIGINT) AS manifest_batches,
         CAST(coalesce(m.manifest_rows, 0) AS BIGINT) AS manifest_rows,
         CAST(coalesce(l.ledger_loaded_batches, 0) AS BIGINT) AS ledger_loaded_batches,
         CAST(coalesce(l.ledger_loaded_rows, 0) AS BIGINT) AS ledger_loaded_rows,
         CAST(coalesce(l.ledger_other_batches, 0) AS BIGINT) AS ledger_other_batches,
         CAST(coalesce(r.raw_batches, 0) AS BIGINT) AS raw_batches,
         CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows
  FROM keys k
  LEFT JOIN m ON m.run_id IS NOT DISTINCT FROM k.run_id AND m.state IS NOT DISTINCT FROM k.state
  LEFT JOIN l ON l.run_id IS NOT DISTINCT FROM k.run_id AND l.state IS NOT DISTINCT FROM k.state
  LEFT JOIN r ON r.run_id IS NOT DISTINCT FROM k.run_id AND r.state IS NOT DISTINCT FROM k.state
)
SELECT *, manifest_rows = ledger_loaded_rows AND ledger_loaded_rows = raw_rows AS balanced FROM tot
