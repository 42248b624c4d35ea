"""Landed batch files: listing, manifests and reading them as RAW rows.

Landed files are handled as a table of (path, modification_time, length,
content), which is what the ``binaryFile`` source gives for a landing root
(``list_landed``). One row is one file, so a task parses whole files and
nothing is split mid-record. Files are parsed where they are scanned, between
the first and the last path wanted, and only their records meet the manifest:
file bytes are never joined or shuffled, however long the manifest is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.functions.batch_paths import batch_id_in, is_batch_file, run_or_state
from bizreg.operators.key_range import within_key_range
from bizreg.sizing import broadcast_if_small
from bizreg.schemas import COMPACTED_LINEAGE_FIELDS, RAW_COLUMNS, RAW_TEXT_COLUMNS, SOURCE_FIELDS
from bizreg.sources.csv_files import file_records, record_count
from bizreg.warehouse import HadoopPaths


def list_run(spark: SparkSession, root: str, run_id: str, kinds: tuple[str, ...] = ("landings", "compacted")) -> DataFrame:
    """One run's batch files and compacted files under ``root``, or one kind of them; other runs' files are not opened."""
    paths = HadoopPaths(spark)
    folders = [root, *[f"{root}/{kind}/{folder}" for kind in kinds for folder in paths.list_dirs(f"{root}/{kind}")]]
    found = [f"{folder}/run_id={run_id}" for folder in folders if paths.exists(f"{folder}/run_id={run_id}")]
    return list_landed(spark, found or root)


def list_landed(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every file under ``root`` (one folder or several) with its bytes, in the landed-files layout.

    ``binaryFile`` leaves out zero-byte files; a missing file and an empty
    one are told apart by the length column of a listing that has them.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def null_text(c: Column) -> Column:
    """Empty text and the exact text NULL read as NULL."""
    return F.when((c == "") | (c == "NULL"), F.lit(None).cast("string")).otherwise(c)


def build_manifest(files: DataFrame) -> DataFrame:
    """Manifest rows for landed batch files, with data-row counts and SHA-256."""
    path = F.col("path")
    batches = files.where(is_batch_file(path))
    counted = batches.select("path", "modification_time", F.sha2("content", 256).alias("checksum"),
                             record_count("content").alias("_n"), batch_id_in(path).alias("batch_id"))
    return counted.select(
        "batch_id",
        run_or_state(path, "run_id").alias("run_id"), run_or_state(path, "state").alias("state"),
        F.regexp_extract("batch_id", r"_([0-9]+)$", 1).try_cast("bigint").alias("offset"),
        F.greatest(F.col("_n") - 1, F.lit(0)).cast("bigint").alias("record_count"),
        F.col("path").alias("batch_file"), "checksum", F.lit("SUCCESS").alias("status"),
        F.col("modification_time").alias("persisted_at"))


def _records_of(files: DataFrame, listed: DataFrame, key: str, width: int) -> DataFrame:
    """Data records of the ``listed`` files, with the columns of ``listed``, whose path is in its column ``key``.

    Files with a record of another width than ``width`` give none.
    """
    records = file_records(within_key_range(files.where("length > 0"), "path", listed, key))
    return (records.where((F.col("record_index") > 0) & (F.col("width") == width)).select("path", "fields")
            .join(broadcast_if_small(listed), F.col("path") == F.col(key)))


def read_batches(resolved: DataFrame, files: DataFrame, ingested_at) -> DataFrame:
    """RAW rows of the listed batch files, stamped with six lineage columns."""
    listed = resolved.select("batch_id", "state", "offset", "batch_file", "run_id")
    recs = _records_of(files, listed, "batch_file", len(SOURCE_FIELDS))
    return recs.select(
        *[null_text(F.col("fields")[i]).alias(c) for i, c in enumerate(RAW_TEXT_COLUMNS)],
        F.col("run_id").alias("_run_id"), F.col("state").alias("_state"), F.col("batch_id").alias("_batch_id"),
        F.col("batch_file").alias("_source_file"), F.col("offset").cast("bigint").alias("_source_offset"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at")).select(*RAW_COLUMNS)


def read_compacted(stored: DataFrame, files: DataFrame, batch_ids: DataFrame, ingested_at) -> DataFrame:
    """RAW rows of compacted files whose lineage names the original batch.

    Only records whose ``__BATCH_ID`` is in ``batch_ids`` are kept.
    """
    listed = stored.select("run_id", "state", F.col("batch_file").alias("file")).distinct()
    recs = _records_of(files, listed, "file", len(SOURCE_FIELDS) + len(COMPACTED_LINEAGE_FIELDS))
    rows = recs.select(
        *[null_text(F.col("fields")[i]).alias(c) for i, c in enumerate(RAW_TEXT_COLUMNS)],
        F.col("run_id").alias("_run_id"), F.col("state").alias("_state"),
        null_text(F.col("fields")[9]).alias("_batch_id"), null_text(F.col("fields")[10]).alias("_source_file"),
        null_text(F.col("fields")[11]).try_cast("bigint").alias("_source_offset"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"))
    wanted = batch_ids.select(F.col("batch_id").alias("_batch_id")).distinct()
    return rows.join(broadcast_if_small(wanted), "_batch_id", "left_semi").select(*RAW_COLUMNS)


READ_MANIFEST_COLUMNS = ["kind", "run_id", "state", "batch_id", "offset", "record_count", "batch_file", "checksum",
                         "status", "file", "file_checksum", "file_record_count"]


def read_manifest(batch_manifest: DataFrame, compaction_manifest: DataFrame, run_id: str) -> DataFrame:
    """The run's manifest: compacted records when there are any, else batches.

    Malformed input (no rows for the run, an empty run or batch id, or
    compaction records of more than one record type) gives no rows.
    """
    comp = compaction_manifest.where(F.col("run_id") == run_id)
    if comp.limit(1).count() > 0:
        types = comp.select("record_type").distinct().count()
        rows = (comp.select("run_id", "state", F.col("batch_file").alias("file"), F.col("checksum").alias("file_checksum"),
                            F.col("record_count").alias("file_record_count"), F.explode("batches").alias("b"))
                .select(F.lit("compacted").alias("kind"), "run_id", "state", "b.batch_id", "b.offset", "b.record_count",
                        F.col("b.source_uri").alias("batch_file"), "b.checksum", F.lit(None).cast("string").alias("status"),
                        "file", "file_checksum", "file_record_count"))
        if types > 1:
            return rows.where(F.lit(False))
    else:
        rows = (batch_manifest.where(F.col("run_id") == run_id)
                .select(F.lit("batch").alias("kind"), "run_id", "state", "batch_id", "offset", "record_count",
                        "batch_file", "checksum", "status", F.lit(None).cast("string").alias("file"),
                        F.lit(None).cast("string").alias("file_checksum"),
                        F.lit(None).cast("bigint").alias("file_record_count")))
    malformed = rows.where((F.col("run_id") == "") | F.col("batch_id").isNull() | (F.col("batch_id") == "")).limit(1).count()
    if malformed:
        return rows.where(F.lit(False))
    return rows.select(*READ_MANIFEST_COLUMNS)
