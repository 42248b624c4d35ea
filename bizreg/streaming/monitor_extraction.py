"""Watch an extraction as a stream: attempts, failures and delivered records per state and hour.

Spark keeps one row of counts per state and hour in the stream's checkpointed
state, so a restart goes on where the last finished micro-batch ended and no
attempt counts twice. There is no watermark: late attempts still count, and the
state stays as small as the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators import pages
from bizreg.schemas import API_PAGES_SCHEMA
from bizreg.warehouse import Warehouse

TABLE = "extraction_monitor"
LAST_ATTEMPT = 5


def hourly_counts(attempts: DataFrame) -> DataFrame:
    """Counts per run, state and hour of ``attempts``, a table or a stream.

    ``alert`` tells that a state's extraction ended: a page failed for good, or
    its last attempt failed.
    """
    ok = F.col("verdict") == "OK"
    ended = (F.col("verdict") == "HTTP_CLIENT_ERROR") | (F.col("retryable") & (F.col("attempt") >= LAST_ATTEMPT))
    judged = pages.judged_attempts(attempts).select("run_id", "state", "requested_at", "elapsed_ms", "attempt", "verdict",
                                                    "retryable", "record_count")
    return judged.groupBy("run_id", "state", F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count("*").alias("attempts"), F.count_if(~ok).alias("failed"), F.count_if(F.col("verdict") == "RATE_LIMITED").alias("rate_limited"),
        F.coalesce(F.sum(F.when(ok, F.col("record_count"))), F.lit(0)).cast("long").alias("records"),
        F.max("elapsed_ms").alias("max_elapsed_ms"), F.max(ended).alias("alert"))


def monitor_extraction(spark: SparkSession, attempts_source: str, wh: Warehouse, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Count every attempt that has arrived under ``attempts_source``, publish the table and stop."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (hourly_counts(reader.parquet(attempts_source)).writeStream.outputMode("complete")
             .foreachBatch(lambda counts, _: wh.write(TABLE, counts))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
