"""Near-duplicate documents by circulant MinHash, with every link confirmed on whole shingle sets.

Words are runs of non-white-space characters with A-Z lower-cased. A document
is the set of its distinct five-word shingles (a shorter text is one shingle),
and two documents are linked when their sets' Jaccard similarity reaches the
threshold. Steps:

1. **Signatures.** One permutation scatters the shingles over 2^32 places, a
   second one, shifted by one place per coordinate, ranks them; the smallest
   ranks form the signature. Equal sets are one node from here on.
2. **Banding.** Nodes that agree on all rows of a band share a bucket. At a
   similarity of 0.85 a pair shares no bucket once in 50 million times, at 0.8
   once in 300,000.
3. **Stars.** Every bucket member is compared with the bucket's two leaders: the
   members with the most company over all their buckets, which are the least
   edited texts of a large family. A bucket of n costs 2n comparisons, and a
   group of copies becomes one component.
4. **The rest.** Members of buckets that still span several components meet
   through their rarest shingles: two sets that are similar enough share one
   near the front of both, counted from the rarest. That is exact, and emits
   few pairs where many texts are alike but not alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.llm.components import connected_components
from bizreg.llm.word_hashing import distinct, mix64, window_hashes, word_hashes
from bizreg.llm.work_tables import stored

SHINGLE_WORDS = 5
BANDS = 24
ROWS_PER_BAND = 4
THRESHOLD = Fraction(85, 100)
_SHIFTS = np.arange(BANDS * ROWS_PER_BAND, dtype=np.uint32)[:, None]
_STRIP = 512


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of 64-bit shingle hashes."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_SHIFTS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(places), _STRIP):
        rank = places[None, at: at + _STRIP] + _SHIFTS
        half = rank >> np.uint32(16)
        rank ^= half
        rank *= np.uint32(0x7FEB352D)
        np.right_shift(rank, np.uint32(15), out=half)
        rank ^= half
        rank *= np.uint32(0x846CA68B)
        np.minimum(low, rank.min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of a signature."""
    rows = low.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        keys = mix64(keys + rows[:, k])
    return keys


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit digest of a shingle set."""
    total = mix64(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix64(np.array([total]))[0].astype(np.int64))


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    for words in word_hashes(texts, fold_case=True):
        yield distinct(window_hashes(words, SHINGLE_WORDS))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, bands = [], [], []
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(shingles))
            nodes.append(set_digest(shingles) if len(shingles) else None)
            bands.append(band_keys(signature(shingles)).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "node", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_digest(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])


def _close_enough(n: Column, m: Column, threshold: Fraction) -> Column:
    """Whether sets of these sizes can reach the threshold at all."""
    return F.least(n, m) * threshold.denominator >= F.greatest(n, m) * threshold.numerator


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Those of ``pairs (a, b)`` whose whole sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - both
    return (pairs.join(left, "a").join(right, "b")
            .where(both * threshold.denominator >= either * threshold.numerator).select("a", "b"))


def _stars(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs ``(a, b)`` of the members of ``shared (bucket, node, n, members)`` with their buckets' leaders.

    One leader has an even node number and one an odd, so that both come from one
    grouped maximum.
    """
    company = shared.groupBy("node").agg(F.sum("members").alias("company"))
    rank = F.struct("company", "node", "n")
    is_odd = F.col("node").bitwiseAND(1) == 1
    leaders = (shared.join(company, "node").groupBy("bucket")
               .agg(F.max(F.when(is_odd, rank)).alias("odd"), F.max(F.when(~is_odd, rank)).alias("even"))
               .select("bucket", F.explode(F.array_compact(F.array("odd", "even"))).alias("leader")))
    return (shared.join(leaders, "bucket")
            .where((F.col("node") != F.col("leader.node")) & _close_enough(F.col("n"), F.col("leader.n"), threshold))
            .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct())


def _pairs_by_rare_shingles(sets: DataFrame, labels: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of nodes in different components that can be similar enough, found through rare shingles.

    Shingles are ordered by how few sets hold them. If the first shingle that
    two sets share stands at place i of n and j of m, they share at most
    min(n - i, m - j), and the threshold asks for t/(1+t) of n + m. For the
    smaller set that is at least 2t/(1+t) of its own size, so few of its
    shingles can be the first, and texts that share a common part which is too
    small never meet on it.
    """
    share = threshold / (1 + threshold)
    each = sets.join(labels, "node").select("node", "component", F.size("shingles").alias("n"),
                                            F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("held_by"))
    order = Window.partitionBy("node").orderBy("held_by", "shingle")
    front = (each.join(common, "shingle").withColumn("place", F.row_number().over(order) - 1)
             .where((F.col("held_by") > 1)
                    & ((F.col("n") - F.col("place")) * threshold.denominator >= F.col("n") * threshold.numerator))
             .select("shingle", "node", "component", "n", "place"))
    front = stored(front, "rare-shingles")
    mixed = (front.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("shingle"))
    front = front.join(mixed, "shingle")
    a = front.where((F.col("n") - F.col("place")) * share.denominator >= 2 * F.col("n") * share.numerator).alias("a")
    b = front.alias("b")
    possible = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.struct("a.n", "a.node") < F.struct("b.n", "b.node"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (possible * share.denominator >= (F.col("a.n") + F.col("b.n")) * share.numerator))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Group ``docs (doc_id, text)`` into near-duplicate components, one row per document.

    Columns: ``doc_id``, ``text_hash`` (xxhash64 of the text, which tells apart
    rows that repeat an id), ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own included) and ``kept`` (whether the
    document is that one). A null or blank text has no shingles and is linked
    with nothing; a null doc_id takes part in links but never names a
    component that has another id. Other columns are ignored. Documents are
    linked from a similarity of ``threshold`` on; the bands suit 0.8 and above.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    marked = stored(texts.mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"), "signatures")

    # One row per distinct set; any of its documents can supply the text again.
    classes = stored(marked.where("node is not null").groupBy("node")
                     .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands")).alias("doc"))
                     .select("node", "doc.*"), "distinct-sets")
    entries = classes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(entries.join(crowded, "bucket"), "shared-buckets")
    sets = _sets_of(texts, classes.join(shared.select("node").distinct(), "node", "left_semi"))

    links = stored(_confirmed(_stars(shared, threshold), sets, threshold), "star-links")
    labels = connected_components(links)

    labelled = shared.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("bucket"))
    open_nodes = labelled.join(mixed, "bucket", "left_semi").select("node", "component").distinct()
    more = stored(_confirmed(_pairs_by_rare_shingles(sets, open_nodes, threshold), sets, threshold), "rare-links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    grouped = (marked.drop("bands").join(labels, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (grouped.join(smallest, "component", "left").withColumn("component_id", component_id)
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _sets_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted nodes, ``(node, shingles)``, computed again from their texts."""
    wanted = wanted.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    found = texts.join(wanted, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return stored(found.select("text").mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"]),
                  "shingle-sets")


def drop_near_duplicates(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """The documents that stand for their component, with all their columns; exact repeats of a row go too."""
    kept = (near_duplicates(docs, threshold).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct())
    # Whole rows travel in one column, so that names of theirs cannot clash with the keys.
    keyed = docs.select(F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_hash"), F.struct("*").alias("row"))
    return (keyed.join(kept, (F.col("key_hash") == F.col("kept_hash")) & F.col("key_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["key_id", "key_hash"]).select("row.*"))


def document_components(spark, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component: ``doc_id, n_shingles, component_id, kept``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
