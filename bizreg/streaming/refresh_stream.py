"""Keep the model current by processing each RAW load once, as a stream.

RAW loads arrive as Parquet files in a folder (each load one or more
files written together). The stream reads them with a fixed schema and,
per micro-batch, runs the incremental refresh step: bronze, silver and
activities are upserted above their high-water marks and gold is rebuilt.
The checkpoint records consumed files, so a restart skips them; a replayed
micro-batch is harmless because its rows sit at or below the marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.plans.refresh import refresh_incremental_step
from bizreg.schemas import RAW_SCHEMA
from bizreg.warehouse import Warehouse


def refresh_stream(spark: SparkSession, raw_source: str, wh: Warehouse, checkpoint: str, loaded_at=None,
                   max_files_per_trigger: int | None = None) -> None:
    """Consume every RAW load available under ``raw_source`` and stop.

    ``loaded_at`` stamps each micro-batch's model rows; by default the
    micro-batch's own newest load time. A load must not be split across
    micro-batches (its rows are numbered together), so leave
    ``max_files_per_trigger`` unset unless every load is a single file.
    """
    from pyspark.sql import functions as F

    def step(batch: DataFrame, epoch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        stamp = loaded_at
        if stamp is None:
            stamp = batch.agg(F.max("_ingested_at")).first()[0]
        refresh_incremental_step(spark, batch, wh, stamp)

    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(raw_source).writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
