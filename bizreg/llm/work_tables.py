"""Intermediate tables: written to the shared work folder and read back, so that lost executors recompute little."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bizreg.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and return it as a table; this cuts its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
