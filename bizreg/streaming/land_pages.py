"""Land API pages from a stream of recorded attempts, each batch exactly once.

Attempts arrive in request order as Parquet files. Each micro-batch gives
its attempts verdicts, picks per page the earliest OK attempt, and lands
the pages that are not landed yet; the landing root itself (its files and
manifest) is the state, so a page whose good response comes in a later
micro-batch lands then, a repeated good response lands nothing, and a
replayed micro-batch after a restart writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.plans import extract
from bizreg.schemas import API_PAGES_SCHEMA


def land_pages_stream(spark: SparkSession, attempts_source: str, root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Consume every recorded attempt available under ``attempts_source`` and stop."""

    def step(batch: DataFrame, epoch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        rows = extract.land_pages(spark, extract.judged(batch), root)
        extract.append_manifest(spark, root, rows)

    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(attempts_source).writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def landed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest the stream has appended so far."""
    return extract.control(spark, root).read("batch_manifest").select(*extract.MANIFEST_OUT)
