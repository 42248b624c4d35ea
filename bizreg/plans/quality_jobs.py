"""Quality and incremental-refresh jobs over a data folder holding RAW.

Quality checks read the written tables of a full refresh (each rule then
scans a stored table instead of recomputing the model).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators import incremental, model, quality
from bizreg.plans import settings
from bizreg.plans.model_jobs import raw_table
from bizreg.plans.refresh import MODEL_TABLES, refresh_full as run_refresh_full, refresh_incremental_step
from bizreg.session import new_work_dir
from bizreg.warehouse import Warehouse


def built_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight tables of a full refresh over all of RAW, as written."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_refresh_full(spark, raw_table(spark, data_dir), wh, settings.REPORT_LOADED_AT)
    return {n: wh.read(n) for n in MODEL_TABLES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(built_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(built_tables(spark, data_dir))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationship(built_tables(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(built_tables(spark, data_dir))


def geography_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_tables(spark, data_dir)
    return quality.geography_key_conflicts(t["dim_geography"], t["fct_registrations"])


def first_build_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("_ingested_at") < F.lit(settings.INCREMENTAL_CUTOFF))


def incremental_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse built in two steps: RAW before the cutoff, then the rest."""
    raw = raw_table(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_refresh_full(spark, first_build_rows(raw), wh, settings.INCREMENTAL_FIRST_LOADED_AT)
    refresh_incremental_step(spark, raw, wh, settings.REPORT_LOADED_AT)
    return wh


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_refresh_full(spark, first_build_rows(raw), wh, settings.INCREMENTAL_FIRST_LOADED_AT)
    return refresh_incremental_step(spark, raw, wh, settings.REPORT_LOADED_AT)


def stale_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities an incremental refresh keeps but a full rebuild drops."""
    inc = incremental_warehouse(spark, data_dir).read("silver_activities")
    full = built_tables(spark, data_dir)["silver_activities"]
    return incremental.stale_rows(inc, full, "activity_key").select("activity_key", "enterprise_key", "nic_code",
                                                                    "nic_description")


def newer_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW rows above the mark of a bronze table built from the first loads."""
    raw = raw_table(spark, data_dir)
    target = model.bronze(first_build_rows(raw), settings.INCREMENTAL_FIRST_LOADED_AT)
    return incremental.newer_than(raw, target, "_ingested_at", "ingested_at")


def upsert_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer enterprises into a silver table built from the first loads."""
    raw = raw_table(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    first = model.silver_enterprises(model.bronze(first_build_rows(raw), settings.INCREMENTAL_FIRST_LOADED_AT),
                                     settings.INCREMENTAL_FIRST_LOADED_AT)
    wh.write("silver_enterprises", first)
    target = wh.read("silver_enterprises")
    bronze_all = model.bronze(raw, settings.REPORT_LOADED_AT)
    changes = model.silver_enterprises(incremental.newer_than(bronze_all, target, "ingested_at"),
                                       settings.REPORT_LOADED_AT)
    wh.write("silver_enterprises", incremental.upsert(target, changes, ["enterprise_key"]))
    return wh.read("silver_enterprises").select("enterprise_key", "enterprise_name", "communication_address",
                                                "run_id", "batch_id", "ingested_at", "silver_loaded_at")


def sync_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align an enterprise table of an older layout with the current one.

    The older layout lacks ``pincode``, carries a retired ``legacy_flag``
    and stores ``msme`` as BIGINT; the result has the current columns and
    types, with ``pincode`` NULL.
    """
    dim = model.ModelTables(raw_table(spark, data_dir), settings.REPORT_LOADED_AT).dim_enterprise
    older = dim.drop("pincode").withColumn("legacy_flag", F.lit(True)).withColumn("msme", F.col("msme").cast("bigint"))
    return incremental.sync_columns(older, dim)


def _two_latest_runs(raw: DataFrame) -> tuple[str, str]:
    runs = sorted(r["_run_id"] for r in raw.select("_run_id").distinct().collect())
    if len(runs) < 2:
        raise ValueError("comparing snapshots needs two runs in RAW")
    return runs[-2], runs[-1]


def changed_enterprises(spark: SparkSession, data_dir: str, before: str | None = None,
                        after: str | None = None) -> DataFrame:
    """Enterprises whose address or activity text changed between two runs.

    Defaults to the two latest runs present in RAW.
    """
    raw = raw_table(spark, data_dir)
    if before is None or after is None:
        before, after = _two_latest_runs(raw)
    # Numbering is per run, so reading only the two runs changes nothing and
    # lets the scan skip the others.
    two_runs = raw.where(F.col("_run_id").isin(before, after))
    rows = model.bronze(two_runs.withColumn("raw_activities", F.col("activities")), settings.REPORT_LOADED_AT,
                        keep=("raw_activities",))
    valid = model.valid_enterprises(rows)
    payload = ["communication_address", "raw_activities", "ingested_at", "source_offset", "batch_id",
               "source_row_number"]

    def snapshot(run_id: str, tag: str) -> DataFrame:
        latest = model.latest_enterprise(valid.where(F.col("run_id") == run_id).select(*model.BUSINESS_KEY, *payload),
                                         payload)
        return latest.select(model.enterprise_key().alias("enterprise_key"),
                             F.col("communication_address").alias(f"address_{tag}"),
                             F.col("raw_activities").alias(f"activities_{tag}"))

    both = snapshot(before, "before").join(snapshot(after, "after"), "enterprise_key")
    activities_changed = ~F.col("activities_before").eqNullSafe(F.col("activities_after"))
    address_changed = ~F.col("address_before").eqNullSafe(F.col("address_after"))
    return (both.where(address_changed | activities_changed)
            .select("enterprise_key", "address_before", "address_after",
                    activities_changed.alias("activities_changed")))
