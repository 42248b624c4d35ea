"""What each enterprise declared over time, from the snapshots that every run loads.

A refresh keeps only an enterprise's newest record. Here each run's snapshot is
reduced to one record per enterprise, and unbroken series of equal values become
versions. Snapshots are ordered by run, so late or repeated loads change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.operators import model

TRACKED = ["communication_address", "pincode", "nic_codes"]


def declared_codes(activities: Column) -> Column:
    """The distinct industry codes of an activity array, sorted; an empty array if there are none."""
    elements = F.try_variant_get(activities, "$", "array<variant>")
    codes = F.transform(elements, lambda e: F.try_variant_get(e, "$.NIC5DigitId", "string"))
    return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(codes))), F.array().cast("array<string>"))


def snapshots(bronze_rows: DataFrame) -> DataFrame:
    """One row per run and enterprise with the tracked values of its newest record in that run."""
    payload = ["communication_address", "pincode", "activities"]
    order = ["ingested_at", "source_offset", "batch_id", "source_row_number"]
    valid = model.valid_enterprises(bronze_rows).select("run_id", *model.BUSINESS_KEY, *payload, *order)
    latest = model.latest_enterprise(valid, payload, within=["run_id"])
    return latest.select("run_id", model.enterprise_key().alias("enterprise_key"), "communication_address", "pincode",
                         declared_codes(F.col("activities")).alias("nic_codes"))


def versions(states: DataFrame) -> DataFrame:
    """Version intervals of ``states`` (one row per run and enterprise), numbered from 1.

    A run without the enterprise doesn't end a version, and a return to earlier
    values starts a new one. NULL equals NULL.
    """
    runs = Window.partitionBy("enterprise_key").orderBy("run_id")
    values = F.struct(*TRACKED)
    changed = F.lag(values).over(runs).isNull() | ~F.lag(values).over(runs).eqNullSafe(values)
    numbered = (states.withColumn("_changed", changed.cast("int"))
                .withColumn("version", F.sum("_changed").over(runs).cast("int")))
    intervals = numbered.groupBy("enterprise_key", "version").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), *[F.first(c).alias(c) for c in TRACKED])
    newest = F.max("version").over(Window.partitionBy("enterprise_key"))
    return intervals.select("enterprise_key", "version", "first_run", "last_run",
                            (F.col("version") == newest).alias("is_current"), *TRACKED)
