WITH per_run AS (
  SELECT run_id, count(*) AS states, CAST(coalesce(sum(coalesce(total_records, 0)), 0) AS BIGINT) AS expected,
         CAST(coalesce(sum(records_written), 0) AS BIGINT) AS actual,
         count(*) FILTER (WHERE status <> 'COMPLETED') AS not_completed,
         count(*) FILTER (WHERE total_records IS NULL) AS missing
  FROM state_checkpoints GROUP BY run_id
),
judged AS (
  SELECT *, CASE WHEN states = 0 THEN 'NoStateResults' WHEN not_completed > 0 THEN 'StateFailure'
                 WHEN missing > 0 THEN 'MissingAPITotal' WHEN actual < expected THEN 'RecordCountMismatch' END AS reason
  FROM per_run
)
SELECT run_id, states, expected, actual,
       CASE WHEN reason IS NOT NULL THEN 'FAILED' WHEN actual > expected THEN 'PASSED_WITH_GROWTH' ELSE 'PASSED' END AS status,
       reason
FROM judged
