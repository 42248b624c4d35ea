"""Enterprises that the source no longer lists.

Merges never delete, so an enterprise that left the registry stays in the
model. Its absence from the newest run proves nothing while that run is
unfinished. It counts only where the run holds all the rows that the
source announced for the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.sizing import broadcast_if_small


def complete_states(raw: DataFrame, outcomes: DataFrame, run_id: str) -> DataFrame:
    """States (``state``) of which ``run_id`` holds at least the announced number of rows.

    ``outcomes`` are page fetch outcomes. The total on a state's first page
    is the announced number; a state without one is never complete, and a
    total of 0 needs no rows.
    """
    held = raw.where(F.col("_run_id") == run_id).groupBy(F.col("_state").alias("state")).agg(F.count("*").alias("held"))
    announced = outcomes.where((F.col("run_id") == run_id) & (F.col("request_offset") == 0)).select("state", "total")
    return (announced.join(held, "state", "left").where(F.coalesce("held", F.lit(0)) >= F.col("total"))
            .select("state"))


def delisted_enterprises(records: DataFrame, complete: DataFrame, run_id: str) -> DataFrame:
    """Enterprises with records, but none in ``run_id``, the newest run.

    ``records`` has ``enterprise_key, run_id, state``, one row per record of
    any run, in any order. ``status`` is DELISTED if every state among an
    enterprise's records is complete, else UNKNOWN; ``last_run`` is the last
    run that held it.
    """
    known = broadcast_if_small(complete.select("state", F.lit(True).alias("complete")))
    return (records.join(known, "state", "left").groupBy("enterprise_key")
            .agg(F.max("run_id").alias("last_run"), F.bool_and(F.coalesce("complete", F.lit(False))).alias("all_complete"))
            .where(F.col("last_run") < run_id)
            .select("enterprise_key", "last_run", F.when(F.col("all_complete"), "DELISTED").otherwise("UNKNOWN").alias("status")))
