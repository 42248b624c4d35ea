"""Pack tokenized documents into training sequences of a fixed length with a grouping genetic algorithm.

A document's ids end with a separator id. Only documents longer than a sequence
are cut; full pieces are sequences of their own. All other pieces are dealt at
random into blocks of bounded size. A block is done as soon as a volume bound
proves its solution optimal, which plain best-fit often achieves. Every other
block is evolved by several islands:

- a solution is a list of sequences (groups of pieces), not of single pieces;
- crossover injects whole well-filled sequences of one parent into the other,
  drops the receiver's sequences that now hold a piece twice, and best-fits the
  pieces this displaces, longest first;
- between epochs each island's best solution migrates to the next island.
"""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.word_tokens import PieceEncoder
from bizreg.llm.work_tables import stored

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
BLOCK_PIECES = 4096
BLOCK_SEQUENCES = 512  # a block of short pieces holds more of them, to fill so many sequences beside its last one
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
WELL_FILLED = 0.995

Solution = list[list[int]]
_PIECE_COLUMNS = "doc_id long, piece int, start long, length long, tokens binary"
_ISLAND_COLUMNS = "block long, island int, ids array<long>, lengths array<int>, groups array<int>, n_groups int, optimal boolean"


def best_fit(solution: Solution, displaced: list[int], lengths: list[int], capacity: int) -> Solution:
    """Put each displaced piece, longest first, where it leaves the least room; open sequences as needed."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some sequence has room r
    for k, group in enumerate(solution):
        room = capacity - sum(map(lengths.__getitem__, group))
        by_room[room].append(k)
        rooms |= 1 << room
    for item in sorted(displaced, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            solution[k].append(item)
        else:
            room, k = capacity, len(solution)
            solution.append([item])
        by_room[room - length].append(k)
        rooms |= 1 << (room - length)
    return solution


def fewest_possible(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the number of sequences: pieces too long to share one, plus the volume of the rest."""
    ordered = np.sort(lengths)
    sums = np.concatenate(([0], np.cumsum(ordered)))
    small = np.unique(np.concatenate(([0], ordered[ordered <= capacity // 2])))
    big = np.searchsorted(ordered, capacity - small, side="right")  # nothing of size >= small fits beside these
    half = np.searchsorted(ordered, capacity // 2, side="right")
    low = np.searchsorted(ordered, small, side="left")
    n_half = big - half
    spare = n_half * capacity - (sums[big] - sums[half])
    rest = np.maximum(0, sums[half] - sums[low] - spare)
    return int(np.max(len(ordered) - half + -(-rest // capacity), initial=0))


def block_count(pieces: int, tokens: int, capacity: int) -> int:
    """Into how many blocks to deal the pieces: each leaves one sequence part-filled, so none may be small."""
    return max(1, min(-(-pieces // BLOCK_PIECES), tokens // (BLOCK_SEQUENCES * capacity)))


def _fitness(solution: Solution, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones."""
    return -len(solution), sum((sum(map(lengths.__getitem__, g)) / capacity) ** 2 for g in solution)


def crossover(receiver: Solution, donor: Solution, lengths: list[int], capacity: int, rng: random.Random) -> Solution:
    """Inject a random half of the donor's well-filled sequences into the receiver."""
    injected = [g[:] for g in donor
                if rng.random() < 0.5 and sum(map(lengths.__getitem__, g)) >= WELL_FILLED * capacity]
    taken = {i for g in injected for i in g}
    child, displaced = injected, []
    for group in receiver:
        if taken.isdisjoint(group):
            child.append(group[:])
        else:
            displaced += [i for i in group if i not in taken]
    # Loosely filled sequences are dealt again together with the displaced pieces.
    loose = [g for g in child if sum(map(lengths.__getitem__, g)) < WELL_FILLED * capacity]
    for group in rng.sample(loose, len(loose) // 3):
        displaced += group
        group.clear()
    return best_fit([g for g in child if g], displaced, lengths, capacity)


def evolve(lengths: np.ndarray, elites: list[Solution], capacity: int, seed: int) -> Solution:
    """The best solution an island finds, starting from the elites that it holds or received."""
    sizes = lengths.tolist()
    rng = random.Random(seed)
    bound = fewest_possible(lengths, capacity)
    population = elites or [best_fit([], list(range(len(sizes))), sizes, capacity)]
    best = max(population, key=lambda s: _fitness(s, sizes, capacity))
    if len(best) <= bound:
        return best
    while len(population) < POPULATION:
        first = rng.sample(range(len(sizes)), len(sizes) // 4)
        rest = set(range(len(sizes))).difference(first)
        population.append(best_fit(best_fit([], first, sizes, capacity), list(rest), sizes, capacity))
    for _ in range(GENERATIONS):
        population.sort(key=lambda s: _fitness(s, sizes, capacity), reverse=True)
        if len(population[0]) <= bound:
            break
        half = population[: POPULATION // 2]
        population = half + [crossover(rng.choice(half), rng.choice(population), sizes, capacity, rng) for _ in half]
    return max(population, key=lambda s: _fitness(s, sizes, capacity))


def _as_solution(groups: np.ndarray) -> Solution:
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    return [g.tolist() for g in np.split(order, cuts)] if len(groups) else []


def _islands(capacity: int, epoch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Evolve each row's block for one epoch; epoch 0 only packs it by best-fit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                block, island = one.column("block")[0].as_py(), one.column("island")[0].as_py()
                lengths = one.column("lengths")[0].values.to_numpy()
                elites = [_as_solution(v[0].values.to_numpy()) for name in ("groups", "migrant")
                          if (v := one.column(name))[0].is_valid]
                solution = (evolve(lengths, elites, capacity, hash((block, island, epoch))) if epoch else
                            best_fit([], list(range(len(lengths))), lengths.tolist(), capacity))
                groups = np.empty(len(lengths), dtype=np.int32)
                for k, group in enumerate(solution):
                    groups[group] = k
                yield pa.RecordBatch.from_arrays(
                    [one.column("block"), one.column("island"), one.column("ids"), one.column("lengths"),
                     pa.array([groups], pa.list_(pa.int32())), pa.array([len(solution)], pa.int32()),
                     pa.array([len(solution) <= fewest_possible(lengths, capacity)])],
                    names=["block", "island", "ids", "lengths", "groups", "n_groups", "optimal"])
    return run


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece of finished blocks: its sequence and its offset there."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.column("block")[row].as_py()
            ids, lengths, groups = (batch.column(c)[row].values.to_numpy() for c in ("ids", "lengths", "groups"))
            order = np.argsort(groups, kind="stable")
            ends = np.cumsum(lengths[order], dtype=np.int64)
            begins = ends - lengths[order]
            first = np.concatenate(([True], np.diff(groups[order]) != 0))
            offsets = begins - np.maximum.accumulate(np.where(first, begins, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[order]), pa.array(block * BLOCK_PIECES * 4 + groups[order].astype(np.int64)),
                 pa.array(offsets)], names=["row_id", "sequence_id", "offset"])


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of ``docs (doc_id, text)``, cut where a document outgrows a sequence.

    One row per piece: ``doc_id, piece, start, length, tokens``, the tokens as
    little-endian unsigned 32-bit ids. A null or empty text is its separator.
    """
    separator = np.array([SEPARATOR_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    tokens = encoder.encode(text) + separator
                    rows += [(doc_id, k, k * capacity, min(capacity, len(tokens) // 4 - k * capacity),
                              tokens[4 * k * capacity: 4 * (k + 1) * capacity])
                             for k in range(-(-len(tokens) // (4 * capacity)))]
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECE_COLUMNS)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
         content: Column | None = None) -> DataFrame:
    """Place every piece of ``docs (doc_id, text)`` in a sequence of at most ``capacity`` tokens.

    Columns: those of :func:`tokenized_pieces`, ``sequence_id`` (any number)
    and ``offset`` (the piece's place there; places follow without gaps).
    Repeated rows and null ids are packed like any other row; other columns
    are ignored; an empty table gives an empty result. Where the tokens
    themselves are not needed, ``content`` is what to carry instead of them,
    such as a checksum of ``tokens``.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, capacity)
                    .withColumn("row_id", F.monotonically_increasing_id()), "token-pieces")
    short = pieces.where(F.col("length") < capacity)
    total = short.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    n_blocks = block_count(total["pieces"], total["tokens"], capacity)
    blocks = (short.groupBy(F.pmod(F.xxhash64("row_id"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("row_id", F.col("length").cast("int").alias("length"))).alias("items"))
              .select("block", F.lit(0).alias("island"), F.col("items.row_id").alias("ids"), F.col("items.length").alias("lengths"),
                      F.lit(None).cast("array<int>").alias("groups"), F.lit(None).cast("array<int>").alias("migrant")))
    spread = max(1, min(n_blocks * ISLANDS, docs.sparkSession.sparkContext.defaultParallelism * 4))
    started = stored(blocks.repartition(spread).mapInArrow(_islands(capacity, 0), _ISLAND_COLUMNS), "best-fit")
    settled = started.where("optimal")
    islands = started.where("not optimal").select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "ids", "lengths", "groups",
        F.lit(None).cast("array<int>").alias("migrant"))
    state = stored(islands.repartition(spread).mapInArrow(_islands(capacity, 1), _ISLAND_COLUMNS), "islands")
    for epoch in range(2, EPOCHS + 1):
        elites = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                              F.col("groups").alias("migrant"))
        state = stored(state.join(elites, ["block", "island"]).mapInArrow(_islands(capacity, epoch), _ISLAND_COLUMNS),
                       "islands")
    state = state.unionByName(settled)
    winner = state.groupBy("block").agg(F.min(F.struct("n_groups", "island")).alias("best")).select("block", "best.island")
    placed = (state.join(winner, ["block", "island"])
              .mapInArrow(_placed, "row_id long, sequence_id long, offset long"))
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("row_id"), "offset": F.lit(0).cast("long")})
    carried = ["row_id", "doc_id", "piece", "start", "length", F.col("tokens") if content is None else content]
    return (short.select(*carried).join(placed, "row_id")
            .unionByName(full.select(*carried, "sequence_id", "offset")).drop("row_id"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands: ids are given as a checksum, ``ids_crc32``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                content=F.crc32("tokens").alias("ids_crc32"))
