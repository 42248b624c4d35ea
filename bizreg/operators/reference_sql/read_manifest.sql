WITH mine AS (SELECT * FROM compaction_manifest WHERE run_id = '20261015T013000Z_b71d04a9'),
rows AS (
  SELECT 'compacted' AS kind, m.run_id, m.state, b.batch_id, b."offset", b.record_count, b.source_uri AS batch_file,
         b.checksum, CAST(NULL AS VARCHAR) AS status, m.batch_file AS file, m.checksum AS file_checksum,
         m.record_count AS file_record_count
  FROM mine m, unnest(m.batches) AS t(b)
)
SELECT * FROM rows
WHERE (SELECT count(DISTINCT record_type) FROM mine) = 1
  AND NOT EXISTS (SELECT 1 FROM rows WHERE run_id = '' OR batch_id IS NULL OR batch_id = '')
