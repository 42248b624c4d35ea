"""Remove passages that an earlier document already holds, found with FM-indexes.

A passage is a window of 13 words. To compare every window with the whole corpus
without sending all documents to all indexes, each window is filed under an
anchor, the four-word phrase inside it that hashes lowest: equal windows have equal
anchors. Neighbouring windows with one anchor form a fragment. Steps:

1. Anchors that only one document holds are dropped; most text ends here.
2. Equal fragments count once, with the smallest doc_id that holds them.
3. A shard indexes the fragments of many anchors in an FM-index. Every fragment is
   streamed against it, and backward search over the wavelet tree finds where each
   of its windows occurs, and so the first document that has it.
4. Anchors with very many different fragments (the last words of a passage that
   countless texts share) would overfill a shard; their windows are compared by
   hash instead, spread over all tasks.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.fm_index import FMIndex
from bizreg.llm.word_hashing import mix64, window_hashes, word_hashes
from bizreg.llm.work_tables import stored

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
_PHRASES = WINDOW_WORDS - ANCHOR_WORDS + 1  # in a window, and the most windows in a fragment
SHARD_WORDS = 1_000_000
CROWDED = 2_000  # different fragments of one anchor from which its windows are compared by hash


def fragments(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each fragment of a text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 1:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    low, width = window_hashes(words, ANCHOR_WORDS), 1
    while width < _PHRASES:
        step = min(width, _PHRASES - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    change = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    runs = np.diff(np.append(change, n))
    if runs.max() > _PHRASES:  # a text that repeats its own words
        parts = -(-runs // _PHRASES)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        change = np.repeat(change, parts) + place * _PHRASES
        runs = np.diff(np.append(change, n))
    return change, runs, low[change]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fragment's place, anchor and digest."""
    for batch in batches:
        found: list[list[np.ndarray]] = [[], [], []]
        sizes = []
        for words in word_hashes(batch.column("text").to_pylist()):
            at, runs, anchors = fragments(words)
            sizes.append(len(at))
            if len(at):
                windows = window_hashes(words, WINDOW_WORDS)  # the first and the last one hold all words of the fragment
                found[0].append(at)
                found[1].append(anchors)
                found[2].append(mix64(windows[at] + mix64(windows[at + runs - 1] + runs.astype(np.uint64))))
        if not found[0]:
            continue
        at, anchors, digests = map(np.concatenate, found)
        own = pa.array(np.repeat(np.arange(len(batch)), sizes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(own), batch.column("row").take(own), pa.array(at, pa.int32()), pa.array(_signed(anchors)),
             pa.array(_signed(digests))], names=["doc_id", "row", "at", "anchor", "digest"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted fragments of each text, or their windows' hashes for crowded anchors."""
    for batch in batches:
        rows, content = [], []
        for words, doc_id, wanted in zip(word_hashes(batch.column("text").to_pylist()), batch.column("doc_id").to_pylist(),
                                         batch.column("wanted").to_pylist(), strict=True):
            at, runs, _ = fragments(words)
            size = dict(zip(at.tolist(), runs.tolist(), strict=True))
            hashes = window_hashes(words, WINDOW_WORDS)
            for w in wanted:
                a, n = w["at"], size[w["at"]]
                rows.append((w["anchor"], w["digest"], doc_id, w["crowded"]))
                content.append(_signed(hashes[a: a + n] if w["crowded"] else words[a: a + n + WINDOW_WORDS - 1]))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()), strict=True)],
                 pa.array(content, pa.list_(pa.int64()))], names=["anchor", "digest", "doc_id", "crowded", "content"])


def first_documents(texts: list[np.ndarray], doc_ids: np.ndarray) -> list[np.ndarray]:
    """For each window of each text, the smallest of ``doc_ids`` whose text holds it."""
    index = FMIndex(texts, WINDOW_WORDS)
    sizes = np.array([len(t) for t in texts]) - WINDOW_WORDS + 1
    # A text has WINDOW_WORDS - 1 more words than windows, so this many starts are passed over at the end of each.
    starts = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * (WINDOW_WORDS - 1), sizes)
    patterns = np.lib.stride_tricks.sliding_window_view(np.concatenate(texts), WINDOW_WORDS)[starts]
    low, high = index.search(patterns, enough=1)
    firsts = np.repeat(doc_ids, sizes)  # a window that is down to one place has only its own
    more = np.flatnonzero(high - low > 1)
    if len(more):
        starts, one, which = np.unique(low[more], return_index=True, return_inverse=True)  # these intervals never overlap
        by_place = np.append(doc_ids[index.text_of], np.iinfo(np.int64).max)
        bounds = np.stack((starts, high[more][one]), axis=1).ravel()
        firsts[more] = np.minimum.reduceat(by_place, bounds)[::2][which]
    return np.split(firsts, np.cumsum(sizes)[:-1])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index runs of whole anchors and search them; ``batches`` come sorted by anchor."""
    held: list[tuple[int, int, int, np.ndarray]] = []
    words = 0

    def settle() -> pa.RecordBatch:
        firsts = first_documents([h[3] for h in held], np.array([h[2] for h in held]))
        return pa.RecordBatch.from_arrays([pa.array([h[1] for h in held], pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                                          names=["digest", "firsts"])

    for batch in batches:
        columns = [batch.column(c) for c in ("anchor", "digest", "doc_id")]
        content = batch.column("content")
        ends = content.offsets.to_numpy()
        flat = content.values.to_numpy()
        for k, (anchor, digest, doc_id) in enumerate(zip(*[c.to_pylist() for c in columns], strict=True)):
            if words >= SHARD_WORDS and anchor != held[-1][0]:
                yield settle()
                held, words = [], 0
            held.append((anchor, digest, doc_id, flat[ends[k]: ends[k + 1]]))
            words += len(held[-1][3])
    if held:
        yield settle()


def _firsts_by_hash(crowded: DataFrame) -> DataFrame:
    """What ``_searched`` returns, for windows given by their hashes."""
    each = crowded.select("digest", "doc_id", F.posexplode("content").alias("place", "window"))
    first = each.groupBy("window").agg(F.min("doc_id").alias("first"))
    placed = F.array_sort(F.collect_set(F.struct("place", "first")))  # rows that repeat bring a fragment twice
    return each.join(first, "window").groupBy("digest").agg(F.transform(placed, lambda p: p["first"]).alias("firsts"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of ``docs (doc_id, row, text)`` that a smaller doc_id has too: ``row``, and ``starts``, their first words."""
    found = docs.where("doc_id is not null").mapInArrow(_filed, "doc_id long, row long, at int, anchor long, digest long")
    shared = stored(found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("anchor"), "shared-anchors")
    places = stored(found.join(shared, "anchor"), "fragment-places")

    distinct = places.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"))
    distinct = stored(distinct.select("anchor", "digest", "first.row", "first.at"), "distinct-fragments")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("many"))
    wanted = (distinct.join(crowded, "anchor", "left").groupBy("row").agg(F.collect_list(F.struct(
        "anchor", "digest", "at", F.col("many").isNotNull().alias("crowded"))).alias("wanted")))
    cut = stored(docs.join(wanted, "row").select("doc_id", "text", "wanted").mapInArrow(
        _cut, "anchor long, digest long, doc_id long, crowded boolean, content array<long>"), "fragments")

    shards = cut.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    firsts = stored(shards.mapInArrow(_searched, "digest long, firsts array<long>")
                    .unionByName(_firsts_by_hash(cut.where("crowded"))), "first-documents")
    start = F.transform("firsts", lambda first, i: F.when(first < F.col("doc_id"), F.col("at") + i))
    return (places.join(firsts, "digest").select("row", F.array_compact(start).alias("starts")).where("size(starts) > 0")
            .groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, texts = [], [], []
        starts = batch.column("starts")
        for k, text in enumerate(batch.column("text").to_pylist()):
            words = (text or "").encode("utf-8", "surrogatepass").split()  # at exactly the six white-space bytes
            sizes.append(len(words))
            gone = 0
            if starts[k].is_valid:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                at = np.unique(starts[k].values.to_numpy())
                edges[at] += 1
                edges[at + WINDOW_WORDS] -= 1
                keep = np.cumsum(edges)[:-1] == 0
                gone = len(words) - int(keep.sum())
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(gone)
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` without the words of passages that a document with a smaller doc_id holds.

    Returns ``doc_id, n_words, n_removed, text``, one row per row, the kept words
    joined by single spaces. Windows are judged on the texts as given. A null
    text has no words; texts of fewer than 13 words have no windows. Rows that
    share a doc_id don't count as earlier than each other, and a row with a null
    id keeps its words and is never the earlier one. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    return (keyed.join(repeated_windows(keyed), "row", "left").select("doc_id", "text", "starts")
            .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, text string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, removed words and a digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
