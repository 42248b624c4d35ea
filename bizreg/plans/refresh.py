"""Full and incremental builds of the model tables.

Each table is written as a new version in a ``Warehouse`` and read back
before the next step uses it, which cuts the lineage (a lost executor
recomputes from the last written table, never from RAW) and gives the
optimizer real file sizes for its broadcast decisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizreg.operators import incremental, model
from bizreg.sizing import broadcast_if_small
from bizreg.sources.tables import stored
from bizreg.warehouse import Warehouse

MODEL_TABLES = model.ModelTables.NAMES
REFRESH_LOG = "refresh_log"

# Sort keys inside written files: search reads enterprises by name, the
# bridge is read by code.
_SORT_WITHIN = {
    "dim_enterprise": ["enterprise_name"],
    "bridge_enterprise_activity": ["nic_code"],
}


def _publish(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    wh.write(name, df, sort_within=_SORT_WITHIN.get(name))
    return wh.read(name)


def _row_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    counts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n in names]
    return reduce(DataFrame.unionByName, counts)


def log_refresh(spark: SparkSession, wh: Warehouse, refreshed_at, mode: str) -> None:
    """Record a completed build; the freshness report reads this log."""
    schema = T.StructType([T.StructField("refreshed_at", T.TimestampType()), T.StructField("mode", T.StringType())])
    row = spark.createDataFrame([(refreshed_at, mode)], schema)
    wh.append(REFRESH_LOG, row)


def build_gold(wh: Warehouse, silver: DataFrame, activities: DataFrame) -> None:
    """Rebuild the five gold tables from written silver and activities."""
    _publish(wh, "dim_enterprise", model.dim_enterprise(silver))
    geography = _publish(wh, "dim_geography", model.dim_geography(silver))
    nic = _publish(wh, "dim_nic_code", model.dim_nic_code(activities))
    _publish(wh, "fct_registrations", model.fct_registrations(silver, geography))
    _publish(wh, "bridge_enterprise_activity", model.bridge_enterprise_activity(activities, nic))


def refresh_full(spark: SparkSession, raw: DataFrame, wh: Warehouse, loaded_at) -> DataFrame:
    """Rebuild all eight model tables from the whole of ``raw``.

    Returns one row per table with its written row count.
    """
    bronze = _publish(wh, "bronze_registrations", model.bronze(raw, loaded_at))
    silver = _publish(wh, "silver_enterprises", model.silver_enterprises(bronze, loaded_at))
    activities = _publish(wh, "silver_activities",
                          model.silver_activities(model.flatten_activities(silver), loaded_at))
    build_gold(wh, silver, activities)
    log_refresh(spark, wh, loaded_at, "full")
    return _row_counts(wh, MODEL_TABLES)


def _repeated_batches(bronze: DataFrame, new_raw: DataFrame) -> DataFrame:
    """The ``_batch_id`` of every batch of ``new_raw`` that ``bronze`` already has rows of."""
    known = bronze.select(F.col("batch_id").alias("_batch_id")).distinct()
    return stored(new_raw.select("_batch_id").distinct().join(known, "_batch_id", "left_semi"), "repeated-batches")


def refresh_incremental_step(spark: SparkSession, raw: DataFrame, wh: Warehouse, loaded_at) -> DataFrame:
    """Bring the model up to date with RAW rows newer than what it holds.

    Bronze takes RAW rows above its ``ingested_at`` mark, numbers only
    those and upserts by the bronze key; silver takes bronze rows above its
    mark and upserts by ``enterprise_key``; activities take silver rows
    above their ``silver_loaded_at`` mark and upsert by ``activity_key``.
    Gold is then rebuilt. An empty or missing table takes every row.
    """
    old_bronze = wh.read_or_none("bronze_registrations")
    new_raw = incremental.newer_than(raw, old_bronze, "_ingested_at", "ingested_at")
    bronze_changes = model.bronze(new_raw, loaded_at)
    repeated = None if old_bronze is None else _repeated_batches(old_bronze, new_raw)
    if repeated is not None and repeated.isEmpty():
        # New loads bring new batches: the merge is a pure insert, so the
        # changes are appended as a new part instead of rewriting bronze.
        wh.append("bronze_registrations", bronze_changes)
        bronze = wh.read("bronze_registrations")
    else:
        # Rows are numbered within their batch, so only those of repeated batches are numbered to find what they replace.
        replacing = None if repeated is None else broadcast_if_small(
            model.bronze(new_raw.join(broadcast_if_small(repeated), "_batch_id", "left_semi"), loaded_at).select(*model.BRONZE_KEY))
        bronze = _publish(wh, "bronze_registrations",
                          incremental.upsert(old_bronze, bronze_changes, model.BRONZE_KEY, replacing))

    old_silver = wh.read_or_none("silver_enterprises")
    new_bronze = incremental.newer_than(bronze, old_silver, "ingested_at")
    silver_changes = model.silver_enterprises(new_bronze, loaded_at)
    silver = _publish(wh, "silver_enterprises", incremental.upsert(old_silver, silver_changes, ["enterprise_key"]))

    old_acts = wh.read_or_none("silver_activities")
    new_silver = incremental.newer_than(silver, old_acts, "silver_loaded_at")
    act_changes = model.silver_activities(model.flatten_activities(new_silver), loaded_at)
    activities = _publish(wh, "silver_activities", incremental.upsert(old_acts, act_changes, ["activity_key"]))

    build_gold(wh, silver, activities)
    log_refresh(spark, wh, loaded_at, "incremental")
    return _row_counts(wh, MODEL_TABLES)
