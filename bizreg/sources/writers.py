"""Writers of exports, batch files and compacted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bizreg.sources.csv_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

# Export header, in column order.
EXPORT_HEADER = ["Enterprise Name", "State", "District", "Pincode", "Address", "Country", "MSME",
                 "Registration Date"]

EXPORT_SCHEMA = T.StructType([
    T.StructField("enterprise_name", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("communication_address", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("msme", T.IntegerType()),
    T.StructField("registration_date", T.DateType()),
])


def write_export(spark: SparkSession, rows: DataFrame, folder: str, single_file: bool = True) -> DataFrame:
    """Write export rows as headed CSV under ``folder``; return what was written.

    A capped export is already one ordered partition, written as one file.
    An uncapped export (``single_file=False``) is written in parallel, one
    file per partition, each in name order within its range.
    """
    renamed = rows.toDF(*EXPORT_HEADER)
    if single_file:
        renamed = renamed.coalesce(1)
    renamed.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)
    return (spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).option("enforceSchema", "true")
            .option("nullValue", "\0").option("emptyValue", "")  # a quoted empty text is not a NULL
            .csv(folder))
