SELECT path, regexp_extract(path, 'run_id=([^/]*)', 1) AS run_id, regexp_extract(path, 'state=([^/]*)', 1) AS state,
       'ORPHAN_BATCH_ARTIFACT' AS reason
FROM landed_files
WHERE strpos(path, '/batches/') > 0 AND ends_with(path, '.csv')
  AND path NOT IN (SELECT batch_file FROM batch_manifest WHERE upper(status) = 'SUCCESS' AND batch_file IS NOT NULL)
