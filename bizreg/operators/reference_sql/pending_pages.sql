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
files AS (SELECT path, length, sha256(content) AS sha FROM landed_files),
parts AS (
  SELECT r.batch_id, r.batch_file, r.checksum, f.path, f.length, f.sha,
         regexp_extract(r.batch_file, '^([A-Za-z][A-Za-z0-9+.-]*):', 1) AS scheme,
         CASE WHEN regexp_matches(r.batch_file, '^[A-Za-z][A-Za-z0-9+.-]*://')
              THEN regexp_extract(r.batch_file, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)', 1) ELSE '' END AS host,
         CASE WHEN regexp_matches(r.batch_file, '^[A-Za-z][A-Za-z0-9+.-]*://')
              THEN regexp_extract(r.batch_file, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/?(.*)$', 1)
              ELSE regexp_extract(r.batch_file, '^[A-Za-z][A-Za-z0-9+.-]*:/*(.*)$', 1) END AS object_key
  FROM resolved r LEFT JOIN files f ON f.path = r.batch_file
),
reasons AS (
  SELECT batch_id, batch_file,
         CASE WHEN batch_file IS NULL OR batch_file = '' THEN 'MissingBatchFile'
              WHEN checksum IS NULL OR checksum = '' THEN 'MissingChecksum'
              WHEN scheme <> 's3' THEN 'InvalidS3Uri'
              WHEN host <> 'landing-zone-a1' THEN 'UnexpectedS3Bucket'
              WHEN object_key = '' THEN 'MissingS3Object'
              WHEN path IS NULL THEN 'S3ObjectNotFound'
              WHEN length = 0 THEN 'S3ObjectEmpty'
              WHEN sha <> checksum THEN 'ChecksumMismatch' END AS reason
  FROM parts
),
states AS (
  SELECT run_id, state, total_records FROM state_checkpoints
  WHERE run_id = '20261015T013000Z_b71d04a9' AND status <> 'COMPLETED' AND total_records > 0
),
checked AS (SELECT r.state, r."offset", x.reason IS NULL AS valid FROM reasons x JOIN resolved r USING (batch_id)),
invalid AS (SELECT DISTINCT state FROM checked WHERE NOT valid),
orphans AS (
  SELECT DISTINCT regexp_extract(path, 'state=([^/]*)', 1) AS state FROM landed_files
  WHERE strpos(path, '/batches/') > 0 AND ends_with(path, '.csv')
    AND regexp_extract(path, 'run_id=([^/]*)', 1) = '20261015T013000Z_b71d04a9'
    AND path NOT IN (SELECT batch_file FROM batch_manifest WHERE upper(status) = 'SUCCESS' AND batch_file IS NOT NULL)
),
blocked AS (
  SELECT run_id, state, CAST(NULL AS BIGINT) AS "offset",
         CASE WHEN state IN (SELECT state FROM invalid) THEN 'INVALID_BATCH' ELSE 'ORPHAN_BATCH_ARTIFACT' END AS reason
  FROM states WHERE state IN (SELECT state FROM invalid) OR state IN (SELECT state FROM orphans)
),
offsets AS (
  SELECT run_id, state, unnest(range(0, total_records, 100)) AS "offset" FROM states
  WHERE state NOT IN (SELECT state FROM invalid) AND state NOT IN (SELECT state FROM orphans)
)
SELECT * FROM blocked
UNION ALL
SELECT o.run_id, o.state, o."offset", 'PENDING' FROM offsets o
WHERE NOT EXISTS (SELECT 1 FROM checked c WHERE c.valid AND c.state = o.state AND c."offset" = o."offset")

