"""Find and remove benchmark text in training documents, with Spark SQL functions only.

Benchmark items are cut into windows of 13 normalised words (a shorter item is
one window). A bitmap of the windows' hashes, of 16 MB at most, goes into every
scan task: a document's own windows are hashed in place and nearly all
drop out there. The few that remain carry their words, so the join with the
benchmark windows compares texts, not hashes. Documents are read once and only
hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.sizing import broadcast_if_small
from bizreg.llm.work_tables import stored

WINDOW_WORDS = 13
FEWEST_SLOTS, MOST_SLOTS = 1 << 19, 1 << 24  # of the bitmap, one byte each
BROADCAST_WINDOWS = 200_000  # beyond this many benchmark windows the hits join by shuffle
CONTAMINATED_SHARE = 20  # a document is contaminated when one word in 20 is hit
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII. Null has none."""
    # lower() changes only A-Z in a text without other letters, and is much faster there.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(F.coalesce(folded, F.lit("")), _SEPARATORS), lambda w: w != "")


def _window_hash(hashes: Column, at: Column, width: int) -> Column:
    return F.xxhash64(F.slice(hashes, at, width))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct windows of ``benchmark (item_id, text)``: ``window, width, items``, the items that hold each."""
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where("size(words) > 0")
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = words.select("item_id", "words", width.alias("width"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - width + 1)).alias("at"))
    return (starts.select(F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("window"), "width", "item_id")
            .groupBy("window", "width").agg(F.collect_set("item_id").alias("items")))


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often and deep it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _slot(hashed: Column, slots: int) -> Column:
    return F.pmod(hashed, F.lit(slots)).cast("int")


def slot_count(windows: int) -> int:
    """Slots for so many windows: eight each, within the bitmap's bounds, so that few other hashes fall on a taken one."""
    return min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (8 * windows).bit_length()))


def _bitmap(windows: DataFrame) -> bytes:
    """A byte per slot, set where some window's hash falls on it."""
    hashes = F.transform(F.split("window", " "), lambda w: F.xxhash64(w))
    taken = bytearray(slot_count(windows.count()))
    for (slot,) in windows.select(_slot(F.xxhash64(hashes), len(taken))).distinct().collect():
        taken[slot] = 1
    return bytes(taken)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much benchmark text each row of ``docs (doc_id, text)`` holds.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside
    some benchmark window), ``spans`` (hit word ranges as start, end; from 0,
    end exclusive), ``items`` (sorted ids of the items found) and
    ``contaminated``. Rows without words have zeros. Items without words are
    never found; items with a null id count as hits but are not listed.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    widths = [r["width"] for r in windows.select("width").distinct().orderBy("width").collect()]  # 13 at most
    taken = _bitmap(windows)
    bitmap = F.lit(taken)

    def suspects(words: Column, hashes: Column, width: int) -> Column:
        # An empty range would count down, so texts shorter than the window get an empty list first.
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(
            F.array().cast("array<int>"))
        marked = F.filter(starts, lambda at: F.substring(bitmap, _slot(_window_hash(hashes, at, width), len(taken)) + 1, 1)
                          == F.lit(b"\x01"))
        return F.transform(marked, lambda at: F.struct(
            (at - 1).alias("start"), F.lit(width).alias("width"), F.array_join(F.slice(words, at, width), " ").alias("window")))

    def judged(words: Column) -> Column:
        found = F.array().cast("array<struct<start:int,width:int,window:string>>")
        if widths:
            found = _given(F.transform(words, lambda w: F.xxhash64(w)),
                           lambda hashes: F.concat(*[suspects(words, hashes, w) for w in widths]))
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"),
                        _given(normalised_words(F.col("text")), judged).alias("judged"))
            .select("row", "doc_id", "text_hash", "judged.n_words", F.explode_outer("judged.found").alias("s"))
            .select("row", "doc_id", "text_hash", "n_words", "s.start", "s.width", "s.window"))
    matched = rows.join(broadcast_if_small(windows, BROADCAST_WINDOWS), ["window", "width"], "left")
    hit = F.col("items").isNotNull()
    per_doc = matched.groupBy("row", "doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set(F.when(hit, F.struct("start", (F.col("start") + F.col("width")).alias("end"))))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    merged = F.aggregate("hits", F.expr("cast(array() as array<struct<start:int,end:int>>)"), _extend)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (per_doc.withColumn("spans", merged).withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))
            .select("doc_id", "text_hash", "n_words", "n_hit", "spans", F.array_sort("items").alias("items"), "contaminated"))


def _extend(spans: Column, hit: Column) -> Column:
    """Add a hit to merged spans: it overlaps the last one, touches it, or starts another."""
    last = F.element_at(spans, -1)
    joined = F.concat(F.slice(spans, 1, F.size(spans) - 1),
                      F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))))
    return F.when((F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= hit["start"]), joined).otherwise(
        F.concat(spans, F.array(hit)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows, with all their columns."""
    found = (find_contamination(docs, benchmark).where("contaminated")
             .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct())
    # Whole rows travel in one column, so that names of theirs cannot clash with the keys.
    keyed = docs.select(F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_hash"), F.struct("*").alias("row"))
    return keyed.join(found, (F.col("key_hash") == F.col("found_hash")) & F.col("key_id").eqNullSafe(F.col("found_id")),
                      "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's benchmark overlap; the items found are given by number and digest."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")
