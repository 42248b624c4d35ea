"""Landing a run from its recorded API attempts.

Every attempt is parsed once and stored with its verdict; each page's accepted attempt (the earliest
OK one) with at least one record becomes one batch file. Pages already
landed under the root are left alone, so the job resumes after a stop and
a rerun writes nothing new. Each landing writes into a folder of its own. The
manifest lists all files of a landing at once, so only landings that it does
not know are looked through, however many files the root holds. The manifest,
the state progress and the run summary are kept in ``{root}/_control`` (hidden
from file listings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions import batch_id_of
from bizreg.operators import manifest as manifest_ops
from bizreg.operators import pages
from bizreg.schemas import MANIFEST_SCHEMA, RAW_TEXT_COLUMNS
from bizreg.session import new_work_dir
from bizreg.sizing import broadcast_if_small
from bizreg.sources.batch_files import DECODED_FIELDS, write_batch_files
from bizreg.sources.landing import build_manifest, list_landed, null_text
from bizreg.sources.tables import stored
from bizreg.warehouse import HadoopPaths, Warehouse

MANIFEST_OUT = ["batch_id", "run_id", "state", "offset", "record_count", "batch_file", "checksum", "status"]


def control(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, f"{root}/_control")


def judged(api_pages: DataFrame) -> DataFrame:
    """Every attempt with its verdict and decoded records, stored so that no later step parses a body again."""
    return stored(pages.check_pages(api_pages, keep_body=True), "attempts")


def accepted_pages(checked: DataFrame) -> DataFrame:
    """Accepted, non-empty pages with their batch identity."""
    return (pages.page_fetch_outcomes(checked)
            .where((F.col("outcome") == "ACCEPTED") & (F.col("record_count") > 0))
            .select("run_id", "state", F.col("request_offset").alias("offset"), "accepted_fetch_id", "record_count",
                    batch_id_of(F.col("run_id"), F.col("state"), F.col("request_offset")).alias("batch_id")))


def raw_rows(api_pages: DataFrame, ingested_at) -> DataFrame:
    """The RAW rows that landing and loading the accepted pages of ``api_pages`` gives; their file is named by its batch."""
    records = pages.accepted_records(judged(api_pages))
    batch = batch_id_of(F.col("run_id"), F.col("state"), F.col("request_offset"))
    return records.select(
        *[null_text(F.col(d)).alias(c) for d, c in zip(DECODED_FIELDS, RAW_TEXT_COLUMNS)],
        F.col("run_id").alias("_run_id"), F.col("state").alias("_state"), batch.alias("_batch_id"),
        F.concat(batch, F.lit(".csv")).alias("_source_file"), F.col("request_offset").alias("_source_offset"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"))


def _unlisted_landings(spark: SparkSession, root: str, manifest: DataFrame | None) -> list[str]:
    """Folders of landings that stopped before the manifest listed their files."""
    listed = set()
    if manifest is not None:
        landing = F.regexp_extract("batch_file", r"/landings/([^/]+)/run_id=", 1)
        listed = {r["landing"] for r in manifest.select(landing.alias("landing")).distinct().collect()}
    return [f"{root}/landings/{name}" for name in HadoopPaths(spark).list_dirs(f"{root}/landings") if name not in listed]


def land_pages(spark: SparkSession, checked: DataFrame, root: str) -> DataFrame:
    """Write batch files for accepted pages not yet landed.

    Returns manifest rows for landed batches the manifest does not list yet
    (just written, or written by an earlier attempt that stopped before its
    manifest append).
    """
    manifest = control(spark, root).read_or_none("batch_manifest")
    folders = _unlisted_landings(spark, root, manifest)
    pending = accepted_pages(checked)
    if manifest is not None:
        pending = pending.join(manifest.select("batch_id"), "batch_id", "left_anti")
    if folders:
        pending = pending.join(build_manifest(list_landed(spark, folders)).select("batch_id"), "batch_id", "left_anti")
    chosen = stored(pending.select(F.col("accepted_fetch_id").alias("fetch_id")), "pending")
    if not chosen.isEmpty():
        records = pages.decode_pages(checked.join(broadcast_if_small(chosen), "fetch_id", "left_semi"), ["OK"])
        batch = batch_id_of(F.col("run_id"), F.col("state"), F.col("request_offset"))
        folders.append(f"{root}/landings/{Warehouse._stamp()}")
        write_batch_files(spark, records.withColumn("batch_id", batch), folders[-1])
    return build_manifest(list_landed(spark, folders)) if folders else spark.createDataFrame([], MANIFEST_SCHEMA)


def append_manifest(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Append manifest rows whose batch is not listed yet; return the manifest."""
    wh = control(spark, root)
    current = wh.read_or_none("batch_manifest")
    new = rows if current is None else rows.join(current.select("batch_id"), "batch_id", "left_anti")
    folder = new_work_dir(spark, "manifest-append")
    new.write.parquet(folder)
    staged = spark.read.parquet(folder)
    if staged.limit(1).count() > 0 or current is None:
        wh.append("batch_manifest", staged)
    return wh.read("batch_manifest")


def land_and_list(spark: SparkSession, checked: DataFrame, root: str) -> DataFrame:
    """Land pending pages, append their manifest rows; the manifest of these runs."""
    manifest = append_manifest(spark, root, land_pages(spark, checked, root))
    run_ids = accepted_pages(checked).select("run_id").distinct()
    return manifest.join(run_ids, "run_id", "left_semi")


def extract_run(spark: SparkSession, api_pages: DataFrame, root: str) -> DataFrame:
    """Land every accepted page, append the manifest, record progress and summary."""
    checked = judged(api_pages)
    manifest = land_and_list(spark, checked, root)
    progress = pages.state_progress(checked)
    wh = control(spark, root)
    wh.write("state_progress", progress)
    summary = manifest_ops.run_summary(wh.read("state_progress"))
    summary.repartition("run_id").write.partitionBy("run_id").json(f"{root}/_control/run_summary/{Warehouse._stamp()}")
    return manifest.select(*MANIFEST_OUT)
