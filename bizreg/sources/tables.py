"""Reading the registry's stored tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizreg.session import new_work_dir

# Session settings the registry's semantics depend on: every stored time is
# UTC, and a JSON object with a repeated key is well-formed (the last value
# wins) rather than unparseable.
REGISTRY_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_registry_conf(spark: SparkSession) -> None:
    for key, value in REGISTRY_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def registry_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    apply_registry_conf(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and return it as a table; this cuts its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
