"""Web archives (WARC 1.1) written and read by Spark, with record boundaries verified as a chain.

A payload may contain the text that opens a record, so a reader that splits a
file there sees false records. Here each place that looks like a record states
where its successor would begin; pointer jumping from the start of the file
then keeps only the records that the chain really reaches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizreg.llm.work_tables import stored
from bizreg.session import new_work_dir
from bizreg.sizing import broadcast_if_small

MAGIC = "WARC/1.1\r\n"
MIN_SHARED_BYTES = 100  # smaller payloads are always written out
RECORDS_PER_FILE = 4000


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to gzip files under ``path``.

    Among equal payloads of at least ``MIN_SHARED_BYTES`` the smallest page_id
    is the response and the others revisit it, without a payload of their own.
    A null page is an empty payload. Rows that repeat the smallest page_id and
    its payload are all responses; rows with a null id never become the one
    others refer to while another id exists.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha2(payload, 256).alias("digest"))
    firsts = (rows.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.count("*").alias("copies"), F.min("page_id").alias("first_id"))
              .where("copies > 1 and first_id is not null").select(F.col("digest").alias("shared"), "first_id"))
    rows = rows.join(firsts, F.col("digest") == F.col("shared"), "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False))
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def field(name: str, value) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    # The writer ends each value with a line feed, the last byte of the record's closing blank lines.
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Payload-Length", F.col("bytes").cast("string")),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body, F.lit("\r\n\r"))
    rows.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def enclosing_records(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, in file order, the offset of the real record it lies in, or -1 before the first.

    A real record is one that the chain from offset 0 visits. Pointer jumping
    finds all of them in a logarithm of steps: the reached set is extended by
    ever longer jumps.
    """
    n = len(offsets)
    at = np.searchsorted(offsets, successors)
    jump = np.append(np.where((at < n) & (offsets[np.minimum(at, n - 1)] == successors), at, n), n)
    reached = np.append(offsets == 0, False)
    for _ in range(n.bit_length()):
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
    return np.maximum.accumulate(np.where(reached[:n], offsets, -1))


def _owners(candidates: pd.DataFrame) -> pd.DataFrame:
    candidates = candidates.sort_values("offset")
    record = enclosing_records(candidates["offset"].to_numpy(), candidates["successor"].to_numpy())
    parts = pd.Series(record).map(pd.Series(record).value_counts())
    return pd.DataFrame({"file": candidates["file"], "line": candidates["line"], "offset": candidates["offset"],
                         "record": record, "parts": parts.to_numpy()})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``: ``file, header, payload``.

    Files are cut wherever a record could begin, and many tasks read a large
    file that is not compressed. Where every part of a file is as long as its own header says, the
    parts are the records, and they are read in place. In a file with any other
    part, such as a payload that holds the opening words, the chain decides; only
    the texts of these files are shuffled.
    """
    # All uses of the chunks read the same list of splits, so their line numbers agree.
    chunks = (spark.read.option("lineSep", MAGIC).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                      F.col("_metadata.file_block_start").alias("block"), "value"))
    header = F.substring_index("value", "\r\n\r\n", 1)
    length = F.regexp_extract(header, r"(?:^|\n)Content-Length: (\d{1,18})(?:\r|$)", 1)
    sizes = chunks.select("file", "line", "block", (F.octet_length("value") + len(MAGIC)).alias("size"),
                          (len(MAGIC) + F.octet_length(header) + 8 + F.nullif(length, F.lit("")).cast("long")).alias("reach"))
    # Nothing stands before a file's first opening words.
    doubtful = broadcast_if_small(stored(sizes.where((F.col("size") > len(MAGIC)) & ~F.col("reach").eqNullSafe(F.col("size")))
                                         .select("file").distinct(), "doubtful-archives"))
    plain = chunks.where("value <> ''").join(doubtful, "file", "left_anti").select("file", "value")
    body = F.expr("substring(value, locate('\r\n\r\n', value) + 4)")
    return (plain.unionByName(_chained(chunks.join(doubtful, "file", "left_semi"), sizes.join(doubtful, "file", "left_semi")))
            .select("file", header.alias("header"), body.alias("body"))
            .select("file", "header", F.expr("left(body, length(body) - 4)").alias("payload")))


def _chained(chunks: DataFrame, sizes: DataFrame) -> DataFrame:
    """The records that the chain reaches, ``file, value``. Per file only offsets meet in one task.

    A record whose payload holds the opening words is put together from its parts.
    """
    so_far = Window.partitionBy("file").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, -1)
    # A chunk starts after the opening words; what precedes the first of them in a file is no record.
    candidates = (sizes.withColumn("offset", F.sum("size").over(so_far) - len(MAGIC)).where("offset is not null")
                  .select("file", "line", "offset", F.coalesce(F.col("offset") + F.col("reach"), F.lit(-1)).alias("successor")))
    owners = (candidates.groupBy("file").applyInPandas(_owners, "file string, line long, offset long, record long, parts long")
              .where("record >= 0"))
    owned = chunks.select("file", "line", "value").join(owners, ["file", "line"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "value")))
    joined = owned.where("parts > 1").groupBy("file", "record").agg(F.array_join(parts["value"], MAGIC).alias("value"))
    return owned.where("parts = 1").select("file", "value").unionByName(joined.select("file", "value"))


def header_field(name: str) -> Column:
    """A field of the ``header`` column; null if it is missing."""
    return F.nullif(F.regexp_extract("header", rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list the records, one row per page.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to`` (the response a revisit stands for).
    """
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    kind = header_field("WARC-Type")
    response = kind == "response"

    def page(name: str) -> Column:
        return F.regexp_extract(header_field(name), r"<urn:page:(-?\d+)>", 1)

    return read_archives(spark, path).select(
        F.nullif(page("WARC-Record-ID"), F.lit("")).cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(header_field("WARC-Payload-Length")).cast("long")
        .alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256))
        .otherwise(F.substring_index(header_field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), F.nullif(page("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"))
