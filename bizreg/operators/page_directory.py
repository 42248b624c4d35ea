"""Where each result page of a state begins, so that a deep page opens without sorting the pages before it.

Enterprises are stored once in result order, in many ranges. The number of a
state's rows in each range gives every row its place, however many rows a state
has; no task ever holds a whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizreg.warehouse import Warehouse

ORDER = ["state_name", "enterprise_name", "enterprise_key"]
SORTED, DIRECTORY = "enterprises_in_order", "page_directory"
_RANGE_BITS = 33  # what monotonically_increasing_id leaves for the rows of a partition


def write_directory(wh: Warehouse, dim: DataFrame, page_size: int = 20) -> DataFrame:
    """Store ``dim`` in result order and the beginnings of its pages; return these."""
    ranges = dim.where("state_name is not null").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    wh.write(SORTED, ranges.withColumn("_at", F.monotonically_increasing_id()))
    rows = wh.read(SORTED).withColumn("_range", F.shiftright("_at", _RANGE_BITS))
    counts = rows.groupBy("state_name", "_range").agg(F.count("*").alias("rows"), F.min("_at").alias("first"))
    earlier = Window.partitionBy("state_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("state_name", "_range", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                           F.sum("rows").over(Window.partitionBy("state_name")).alias("total"))
    place = F.col("before") + F.col("_at") - F.col("first")
    pages = (rows.join(counts, ["state_name", "_range"]).withColumn("place", place).where(F.col("place") % page_size == 0)
             .select("state_name", (F.col("place") / page_size + 1).cast("long").alias("page"),
                     F.col("enterprise_name").alias("first_name"), F.col("enterprise_key").alias("first_key"),
                     F.least(F.lit(page_size), F.col("total") - F.col("place")).cast("long").alias("row_count")))
    wh.write(DIRECTORY, pages)
    return wh.read(DIRECTORY)


def open_page(wh: Warehouse, state: str, page: int) -> DataFrame:
    """The rows of one page in order; the scan skips all ranges that end before it or begin behind it.

    A page number behind the last one gives no rows.
    """
    begins = (wh.read(DIRECTORY).where((F.col("state_name") == state) & F.col("page").isin(page, page + 1))
              .orderBy("page").collect())
    rows = wh.read(SORTED).drop("_at").where(F.col("state_name") == state)
    if not begins or begins[0]["page"] != page:
        return rows.limit(0)
    at = F.struct("enterprise_name", "enterprise_key")

    def beginning(row):
        return F.struct(F.lit(row["first_name"]).alias("enterprise_name"), F.lit(row["first_key"]).alias("enterprise_key"))

    rows = rows.where((F.col("enterprise_name") >= begins[0]["first_name"]) & (at >= beginning(begins[0])))
    if len(begins) > 1:
        rows = rows.where((F.col("enterprise_name") <= begins[1]["first_name"]) & (at < beginning(begins[1])))
    return rows.orderBy("enterprise_name", "enterprise_key").limit(begins[0]["row_count"])
