"""Counts of distinct enterprises over any set of runs, from one small sketch per run.

HyperLogLog sketches can be merged, so an enterprise that several runs hold counts
once. A sketch has a fixed size however many enterprises it has seen.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_REGISTERS = 17  # 2^17 registers, 64 KB: a relative standard error of about 0.3%


def run_sketches(enterprises: DataFrame) -> DataFrame:
    """One sketch per run of ``enterprises (run_id, enterprise_key)``, combined before the shuffle."""
    return enterprises.groupBy("run_id").agg(F.hll_sketch_agg("enterprise_key", F.lit(LG_REGISTERS)).alias("sketch"))


def run_set_counts(sketches: DataFrame, run_ids: list[str]) -> DataFrame:
    """The estimated number of distinct enterprises in every non-empty set of ``run_ids``; 0 for runs without any."""
    spark = sketches.sparkSession
    sets = [(",".join(s), list(s)) for n in range(1, len(run_ids) + 1) for s in combinations(sorted(run_ids), n)]
    members = spark.createDataFrame(sets, "runs string, run_ids array<string>").select("runs", F.explode("run_ids").alias("run_id"))
    return (members.join(sketches, "run_id", "left").groupBy("runs").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("runs", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("enterprises")))
