"""Dashboard totals that a refresh keeps up to date from what it changed.

Each total is a count under a panel and a label. Enterprises that a refresh adds
or replaces are counted under their new values, and taken off under the values
they had before; nothing else of the registry is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["panel", "label"]


def _counted(rows: DataFrame, labels: dict, sign: int) -> DataFrame:
    """``sign`` per row under each of its labels, summed. Labels that are NULL don't count."""
    entries = F.array(*[F.struct(F.lit(panel).alias("panel"), label.alias("label")) for panel, label in labels.items()])
    return (rows.select(F.explode(entries).alias("e")).where("e.label is not null")
            .groupBy("e.panel", "e.label").agg((F.count("*") * sign).alias("value")))


def enterprise_totals(enterprises: DataFrame, sign: int = 1) -> DataFrame:
    """Totals over enterprises: all, and by state, district name and month of registration."""
    return _counted(enterprises, {"enterprises": F.lit("all"), "state": F.col("state_name"), "district": F.col("district_name"),
                                  "month": F.date_format("registration_date", "yyyy-MM")}, sign)


def activity_totals(activities: DataFrame, sign: int = 1) -> DataFrame:
    """Totals over the activities of enterprises, by industry code."""
    return _counted(activities, {"industry": F.col("nic_code")}, sign)


def changes(before: DataFrame | None, after: DataFrame, key: str, loaded: str = "silver_loaded_at") -> tuple[DataFrame, DataFrame]:
    """The rows of ``after`` that a refresh wrote, and those of ``before`` that they replaced."""
    if before is None:
        return after, after.limit(0)
    mark = before.agg(F.max(loaded).alias("m")).first()["m"]
    new = after if mark is None else after.where(F.col(loaded) > F.lit(mark))
    return new, before.join(new.select(key), key, "left_semi")


def updated_totals(totals: DataFrame | None, enterprises: tuple[DataFrame, DataFrame],
                   activities: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``totals (panel, label, value)`` after a refresh, given the new and the replaced rows of both tables."""
    parts = [enterprise_totals(enterprises[0]), enterprise_totals(enterprises[1], -1),
             activity_totals(activities[0]), activity_totals(activities[1], -1)]
    for part in ([] if totals is None else [totals]) + parts[1:]:
        parts[0] = parts[0].unionByName(part.select(*KEYS, "value"))
    return parts[0].groupBy(*KEYS).agg(F.sum("value").alias("value")).where("value > 0")
