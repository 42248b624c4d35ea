"""The batch manifest: resolution, artifact checks and reconciliation.

Every check returns a verdict per item instead of stopping at the first
bad one; the calling job refuses to write when any verdict is a failure.
Manifest-sized inputs (one row per batch) are small next to RAW, so joins
against them are broadcast by adaptive execution once measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions import pct_change_1dp
from bizreg.functions.batch_paths import is_batch_file, run_or_state
from bizreg.operators.key_range import within_key_range

MANIFEST_COLUMNS = ["batch_id", "run_id", "state", "offset", "record_count", "batch_file", "checksum",
                    "status", "persisted_at"]

def _earliest() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def manifest_verdicts(manifest: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Per run: the reason its manifest cannot be resolved, NULL when it can.

    Reasons: no SUCCESS candidates, an empty batch id, or one batch id
    listed with two different (checksum, file) pairs (NULL equals NULL).
    """
    cands = manifest.where(F.upper(F.col("status")) == "SUCCESS")
    per_batch = cands.groupBy("run_id", "batch_id").agg(
        F.count_distinct(F.to_json(F.struct("checksum", "batch_file"))).alias("variants"))
    per_run = per_batch.groupBy("run_id").agg(
        F.max(F.when(_blank(F.col("batch_id")), 1)).alias("empty_id"),
        F.max(F.when(F.col("variants") > 1, 1)).alias("conflict"),
        F.lit(1).alias("has_candidates"))
    runs = run_ids if run_ids is not None else manifest.select("run_id").distinct()
    problem = (F.when(F.col("has_candidates").isNull(), "NoCandidates")
               .when(F.col("empty_id") == 1, "EmptyBatchId")
               .when(F.col("conflict") == 1, "ConflictingRepeat"))
    return runs.join(per_run, "run_id", "left").select("run_id", problem.alias("problem"))


def resolve_all(manifest: DataFrame) -> DataFrame:
    """One SUCCESS row per (run, batch) for every run whose manifest resolves.

    The newest entry wins (NULL ``persisted_at`` counts as earliest); runs
    with a problem contribute no rows.
    """
    cands = manifest.where(F.upper(F.col("status")) == "SUCCESS")
    order = F.struct(F.coalesce(F.col("persisted_at"), _earliest()), F.col("record_count"), F.col("offset"),
                     F.col("state"))
    latest = (cands.groupBy("run_id", "batch_id")
              .agg(F.max_by(F.struct(*MANIFEST_COLUMNS), order).alias("w"))
              .select(*[F.col(f"w.{c}").alias(c) for c in MANIFEST_COLUMNS])
              .withColumn("status", F.lit("SUCCESS")))
    good = manifest_verdicts(manifest).where(F.col("problem").isNull()).select("run_id")
    return latest.join(good, "run_id", "left_semi").select(*MANIFEST_COLUMNS)


def resolve_manifest(manifest: DataFrame, run_id: str) -> DataFrame:
    """One run's resolved manifest; empty when the run's manifest is in error."""
    one = manifest.where(F.col("run_id") == run_id)
    return resolve_all(one)


def manifest_problem(manifest: DataFrame, run_id: str) -> str | None:
    """The run's resolution problem, or None (a one-row verdict)."""
    runs = manifest.sparkSession.createDataFrame([(run_id,)], "run_id string")
    return manifest_verdicts(manifest.where(F.col("run_id") == run_id), runs).first()["problem"]


def split_uri(uri: Column) -> tuple[Column, Column, Column]:
    """Scheme, host and object key of a URI (keys may hold spaces).

    ``s3://bucket/key`` has host ``bucket``; ``file:/tmp/x`` has no host.
    """
    scheme = F.regexp_extract(uri, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    has_host = uri.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    host = F.when(has_host, F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)", 1)).otherwise(F.lit(""))
    key = F.when(has_host, F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/?(.*)$", 1)).otherwise(
        F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*:/*(.*)$", 1))
    return scheme, host, key


def root_location(root: str) -> tuple[str, str]:
    """(scheme, host) of a landing root URI such as ``s3://bucket`` or ``file:/tmp/x``."""
    if "://" in root:
        scheme, rest = root.split("://", 1)
        return scheme, rest.split("/", 1)[0]
    if ":" in root:
        return root.split(":", 1)[0], ""
    return "file", ""


def file_hashes(files: DataFrame) -> DataFrame:
    """Path, length and SHA-256 hex of each landed file.

    Hashing happens on the file side before any join, so only 64-character
    digests move, never the bytes.
    """
    return files.select("path", "length", F.sha2(F.col("content"), 256).alias("sha256"))


def validate_artifacts(resolved: DataFrame, files: DataFrame, bucket: str, scheme: str = "s3") -> DataFrame:
    """First reason each batch's file is unusable; NULL reason when valid.

    Only files between the first and last path expected in this bucket are hashed.
    """
    s, host, key = split_uri(F.col("batch_file"))
    here = resolved.where((s == scheme) & (host == bucket))
    hashes = file_hashes(within_key_range(files, "path", here, "batch_file")).withColumnRenamed("path", "_path")
    joined = resolved.join(hashes, F.col("batch_file") == F.col("_path"), "left")
    reason = (F.when(_blank(F.col("batch_file")), "MissingBatchFile")
              .when(_blank(F.col("checksum")), "MissingChecksum")
              .when(s != scheme, "InvalidS3Uri")
              .when(host != bucket, "UnexpectedS3Bucket")
              .when(key == "", "MissingS3Object")
              .when(F.col("_path").isNull(), "S3ObjectNotFound")
              .when(F.col("length") == 0, "S3ObjectEmpty")
              .when(F.col("sha256") != F.col("checksum"), "ChecksumMismatch"))
    return joined.select("batch_id", "batch_file", reason.isNull().alias("valid"), reason.alias("reason"))


def batch_paths(files: DataFrame) -> DataFrame:
    """Landed batch files of either layout with run and state."""
    path = F.col("path")
    return files.where(is_batch_file(path)).select(
        "path", run_or_state(path, "run_id").alias("run_id"), run_or_state(path, "state").alias("state"))


def orphan_artifacts(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed batch files that no SUCCESS manifest entry lists."""
    listed = (manifest.where(F.upper(F.col("status")) == "SUCCESS")
              .select(F.col("batch_file").alias("path")).where(F.col("path").isNotNull()).distinct())
    return (batch_paths(files).join(listed, "path", "left_anti")
            .select("path", "run_id", "state", F.lit("ORPHAN_BATCH_ARTIFACT").alias("reason")))


def reconcile_states(checkpoints: DataFrame, resolved: DataFrame, run_id: str) -> DataFrame:
    """Each state's source total against the rows its resolved batches hold."""
    landed = resolved.groupBy("state").agg(F.sum("record_count").alias("actual"),
                                           F.max(F.col("offset") + F.col("record_count")).alias("next_offset"))
    rows = checkpoints.where(F.col("run_id") == run_id).join(landed, "state", "left")
    expected, actual = F.col("total_records"), F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    reason = (F.when(expected.isNull(), "MissingAPITotal").when(actual < expected, "RecordCountMismatch"))
    status = (F.when(reason.isNotNull(), "FAILED").when(actual > expected, "PASSED_WITH_GROWTH").otherwise("PASSED"))
    return rows.select("run_id", "state", expected.alias("expected"), actual.alias("actual"),
                       (actual - expected).alias("difference"),
                       F.coalesce(F.col("next_offset"), F.lit(0)).cast("bigint").alias("next_offset"),
                       status.alias("status"), reason.alias("reason"))


def _run_reconciliation(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("states"),
        F.coalesce(F.sum(F.coalesce("total_records", F.lit(0))), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.sum("records_written"), F.lit(0)).cast("bigint").alias("actual"),
        F.count_if(F.col("status") != "COMPLETED").alias("not_completed"),
        F.count_if(F.col("total_records").isNull()).alias("missing_totals"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_states"),
        F.count_if(F.col("status") == "FAILED").alias("failed_states"),
        F.min("updated_at").alias("started_at"), F.max("updated_at").alias("completed_at"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "FAILED", F.struct(
            "state", "failure_reason", "failure_stage", "failure_detail", "retry_count", "http_status",
            "failed_at")))).alias("failures"))


def _run_reason() -> Column:
    return (F.when(F.col("states") == 0, "NoStateResults")
            .when(F.col("not_completed") > 0, "StateFailure")
            .when(F.col("missing_totals") > 0, "MissingAPITotal")
            .when(F.col("actual") < F.col("expected"), "RecordCountMismatch"))


def _run_status() -> Column:
    return (F.when(_run_reason().isNotNull(), "FAILED")
            .when(F.col("actual") > F.col("expected"), "PASSED_WITH_GROWTH").otherwise("PASSED"))


def reconcile_run(checkpoints: DataFrame) -> DataFrame:
    """One reconciliation verdict per run, with the first failing reason."""
    return _run_reconciliation(checkpoints).select("run_id", "states", "expected", "actual",
                                                   _run_status().alias("status"), _run_reason().alias("reason"))


def run_summary(checkpoints: DataFrame) -> DataFrame:
    """Durable run summary: totals, both statuses and the failed states."""
    rec = _run_reconciliation(checkpoints)
    passed = _run_status().isin("PASSED", "PASSED_WITH_GROWTH")
    return rec.select(
        "run_id", "started_at", "completed_at", F.col("states").alias("requested_states"), "completed_states",
        "failed_states", F.col("expected").alias("expected_records"), F.col("actual").alias("actual_records"),
        F.when(passed, "PASSED").otherwise("FAILED").alias("reconciliation_status"),
        F.when(passed & (F.col("failed_states") == 0), "COMPLETED").otherwise("FAILED").alias("run_status"),
        "failures")


def run_over_run_growth(checkpoints: DataFrame, before: str, after: str) -> DataFrame:
    """Source totals per state in two runs, with the change between them."""
    b = checkpoints.where(F.col("run_id") == before).select("state", F.col("total_records").alias("total_before"))
    a = checkpoints.where(F.col("run_id") == after).select("state", F.col("total_records").alias("total_after"))
    both = b.join(a, "state", "full_outer")
    change = F.col("total_after") - F.col("total_before")
    pct = F.when(F.col("total_before") != 0, pct_change_1dp(F.col("total_after"), F.col("total_before")))
    return both.select("state", "total_before", "total_after", change.alias("change"), pct.alias("change_pct"))


def pending_pages(checkpoints: DataFrame, manifest: DataFrame, files: DataFrame, run_id: str, page_size: int,
                  bucket: str) -> DataFrame:
    """Pages a resumed run must still fetch, or why a state is blocked.

    Unfinished states with a positive total: an invalid batch blocks the
    state (INVALID_BATCH), else an orphan batch file does
    (ORPHAN_BATCH_ARTIFACT); otherwise every page offset below the total
    without a valid batch is PENDING.
    """
    states = (checkpoints.where((F.col("run_id") == run_id) & (F.col("status") != "COMPLETED")
                                & (F.col("total_records") > 0))
              .select("run_id", "state", "total_records"))
    resolved = resolve_manifest(manifest, run_id)
    checks = validate_artifacts(resolved, files, bucket).join(resolved.select("batch_id", "state", "offset"),
                                                              "batch_id")
    invalid = checks.where(~F.col("valid")).select("state").distinct().withColumn("_invalid", F.lit(True))
    orphans = (orphan_artifacts(files, manifest).where(F.col("run_id") == run_id).select("state").distinct()
               .withColumn("_orphan", F.lit(True)))
    flagged = states.join(invalid, "state", "left").join(orphans, "state", "left")
    blocked = flagged.where(F.col("_invalid") | F.col("_orphan")).select(
        "run_id", "state", F.lit(None).cast("bigint").alias("offset"),
        F.when(F.col("_invalid"), "INVALID_BATCH").otherwise("ORPHAN_BATCH_ARTIFACT").alias("reason"))
    open_states = flagged.where(F.col("_invalid").isNull() & F.col("_orphan").isNull())
    offsets = open_states.select("run_id", "state", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("total_records") - 1, F.lit(page_size).cast("bigint"))).alias("offset"))
    done = checks.where(F.col("valid")).select("state", "offset")
    pending = offsets.join(done, ["state", "offset"], "left_anti").select(
        "run_id", "state", "offset", F.lit("PENDING").alias("reason"))
    return blocked.unionByName(pending)


def audit_landing(resolved: DataFrame, found: DataFrame, run_id: str) -> DataFrame:
    """Compare a run's listed batches with the batch files that landed, in both directions.

    ``found`` has a manifest row per landed file. One row per batch that is listed
    or found: ORPHAN (not listed), MISSING (no file where it is listed), CHANGED,
    ROW_COUNT or OK. Other files of a batch are only counted.
    """
    found = found.where(F.col("run_id") == run_id).select("batch_id", F.col("batch_file").alias("path"), F.col("checksum").alias("sha256"),
                                                          F.col("record_count").alias("found_rows"))
    listed = resolved.select("batch_id", "batch_file", "checksum", F.col("record_count").alias("listed_rows"), F.lit(True).alias("listed"))
    at_place = listed.join(found.drop("batch_id"), F.col("path") == F.col("batch_file"), "left")
    others = (found.join(listed.select("batch_file"), F.col("path") == F.col("batch_file"), "left_anti")
              .groupBy("batch_id").agg(F.count("*").alias("other_files")))
    finding = (F.when(F.col("listed").isNull(), "ORPHAN").when(F.col("path").isNull(), "MISSING")
               .when(~F.col("checksum").eqNullSafe(F.col("sha256")), "CHANGED")
               .when(F.col("found_rows") != F.col("listed_rows"), "ROW_COUNT").otherwise("OK"))
    return at_place.join(others, "batch_id", "full_outer").select(
        F.lit(run_id).alias("run_id"), "batch_id", "listed_rows", "found_rows",
        F.coalesce("other_files", F.lit(0)).cast("long").alias("other_files"), finding.alias("finding"))
