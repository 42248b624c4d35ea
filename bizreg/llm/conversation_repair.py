"""Repair the turn structure of chat conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Damaged turns are kept, given another role, deleted, or
joined by inserted empty turns; the cheapest set of edits is found by weighted CYK
parsing. Its grammar, in Chomsky normal form, has a symbol (p, q) for "these turns
lead from state p to state q", with the rules (p, q) -> (p, r) (r, q). The cell of
a span holds each symbol's least (cost, edits). Insertions need no turn, so every
cell is closed over them. Cells are joined bottom-up by span length, 1, 2, 4 and so
on. As there is a symbol for every state between two spans, one split per span
already gives the same minimum as all splits.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAULTS = ("none", "blank", "duplicate", "truncated")
_SPACE = " \t\n\x0b\f\r"
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the repaired turns so far end in
_NEXT = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_RULES = [(p, r, q) for p in range(4) for r in range(4) for q in range(4)]
HELD_BYTES = 64 << 20

Cell = dict[tuple[int, int], tuple[int, str]]


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for p, r, q in _RULES:
        if (p, r) in left and (r, q) in right:
            (cost, edits), (more, rest) = left[p, r], right[r, q]
            if (p, q) not in out or (cost + more, edits + rest) < out[p, q]:
                out[p, q] = cost + more, edits + rest
    return out


def _insertions() -> Cell:
    """Ways from state to state by insertions alone."""
    none = {(p, p): (0, "") for p in range(4)}
    step = none | {(p, q): (INSERT, "I") for role in "ua" for p, q in _NEXT[role].items()}
    return join(step, join(step, step))


@lru_cache
def turn_cell(turn: str) -> Cell:
    """The cell of one turn: its role's initial, a capital if truncated, or ``x`` if it must go."""
    ways = {(p, p): (DELETE, "D") for p in range(4)}
    if turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        changed = {(p, q): (REROLE + extra, "R") for role in "ua" for p, q in _NEXT[role].items()}
        kept = {(p, q): (extra, "K") for p, q in _NEXT.get(turn.lower(), {}).items()}
        ways |= changed | kept
    return join(_insertions(), join(ways, _insertions()))


def cheapest_edits(turns: str) -> str:
    """The cheapest edits of a conversation, the first in ASCII order among equals: K, R, D, I in turn order."""
    return _short(turns) if len(turns) <= 32 else _parsed(turns)


def _parsed(turns: str) -> str:
    if not turns:
        return ""
    spans = [turn_cell(t) for t in turns]
    while len(spans) > 1:
        spans = [join(*spans[i: i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][_EMPTY, _EMPTY], spans[0].get((_EMPTY, _ASSISTANT), (np.inf, "")))[1]


_short = lru_cache(maxsize=200_000)(_parsed)
# A turn's code is its initial's place in "?sua" plus four times its fault's number.
_SYMBOLS = bytes(ord("x" if k // 4 in (1, 2) else "osua"[k % 4].upper() if k // 4 == 3 else "osua"[k % 4]) for k in range(16))


class _Held:
    """Record batches kept until their conversations are complete; on the task's disk once there are many."""

    def __init__(self) -> None:
        self.batches: list[pa.RecordBatch] = []
        self.codes: list[np.ndarray] = []
        self.starts: list[int] = []
        self.rows = self._bytes = 0
        self._file = self._writer = None

    def add(self, batch: pa.RecordBatch, starts: np.ndarray) -> None:
        self.codes.append(batch.column("code").to_numpy(zero_copy_only=False).astype(np.uint8))
        self.starts += (starts + self.rows).tolist()
        self.rows += len(batch)
        self.batches.append(batch)
        self._bytes += batch.nbytes
        if self._bytes > HELD_BYTES:
            if self._writer is None:
                self._file = tempfile.TemporaryFile()
                self._writer = pa.ipc.new_stream(self._file, batch.schema)
            for b in self.batches:
                self._writer.write_batch(b)
            self.batches, self._bytes = [], 0

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self._writer is not None:
            self._writer.close()
            self._file.seek(0)
            yield from pa.ipc.open_stream(self._file)
        yield from self.batches


def _conversation_starts(ids: pa.Array, before: list) -> np.ndarray:
    """Where another conversation begins; ``before`` holds the id of the row before the first, if there is one."""
    codes = pc.dictionary_encode(ids, null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    new = np.flatnonzero(np.diff(codes)) + 1
    return new if before and before[0] == ids[0].as_py() else np.concatenate(([0], new))


def repair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, conversation after conversation, with their edits and the inserted turns."""
    held, before = _Held(), []
    for batch in batches:
        if not len(batch):
            continue
        starts = _conversation_starts(batch.column("conv_id"), before)
        cut = int(starts[-1]) if len(starts) else 0
        if len(starts):  # all conversations before the last one are complete
            held.add(batch[:cut], starts[:-1])
            yield from _edited(held)
            held = _Held()
        held.add(batch[cut:], np.zeros(min(1, len(starts)), dtype=int))
        before = [batch.column("conv_id")[-1].as_py()]
    yield from _edited(held)


def _edited(held: _Held) -> Iterator[pa.RecordBatch]:
    if not held.rows:
        return
    codes = np.concatenate(held.codes)
    ends = np.array([*held.starts[1:], held.rows])
    symbols = _SYMBOLS.decode()
    turns = codes.tobytes().decode("latin-1").translate({i: c for i, c in enumerate(symbols)})
    audits = [cheapest_edits(turns[a:b]) for a, b in zip(held.starts, ends, strict=True)]
    sizes = np.array([len(a) for a in audits])
    edits = np.frombuffer("".join(audits).encode(), dtype=np.uint8)
    inserted, deleted = edits == ord("I"), edits == ord("D")
    # An inserted turn goes with the row it precedes, or with the last row of its conversation.
    row = np.minimum(np.cumsum(~inserted) - ~inserted, np.repeat(ends, sizes) - 1)
    code = codes[row]
    # After a first system turn, user and assistant alternate.
    firsts = np.cumsum(sizes) - sizes
    place = np.cumsum(~deleted) - 1
    system = (edits == ord("K")) & (code % 4 == 1)
    turned = np.cumsum(system)
    offset = np.repeat(place[firsts] + deleted[firsts], sizes)
    led = turned - np.repeat(turned[firsts] - system[firsts], sizes)
    user = (place - offset - led) % 2 == 0
    role = np.where(edits == ord("K"), 0, np.where(deleted, 0, np.where(user, 1, 2)))
    initial = codes % 4
    follows = np.ones(held.rows, dtype=bool)
    follows[1:] = np.isin(initial[:-1] * 4 + initial[1:], [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])  # su, ua, au
    follows[held.starts] = True
    cost = np.select([inserted, deleted, edits == ord("R")], [INSERT, DELETE, REROLE], 0) + TRUNCATED * (
        ~inserted & ~deleted & (code // 4 == 3))

    at = 0
    for batch in held:
        a, b = np.searchsorted(row, [at, at + len(batch)])
        own, new = pa.array(row[a:b] - at), pa.array(inserted[a:b])
        none = pa.scalar(None, pa.string())
        roles = pc.if_else(pa.array(role[a:b] == 0), batch.column("role").take(own),
                           pa.array(np.array(["", "user", "assistant"], dtype=object)[role[a:b]], pa.string()))
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id").take(own),
            pc.if_else(new, pa.scalar(None, batch.column("turn").type), batch.column("turn").take(own)),
            roles, pc.if_else(new, "", batch.column("text").take(own)),
            pa.array(list(edits[a:b].tobytes().decode()), pa.string()),
            pc.if_else(new, none, pa.array(np.array(FAULTS, dtype=object)[code[a:b] // 4], pa.string())),
            pa.array(~follows[row[a:b]] & ~inserted[a:b]), pa.array(cost[a:b], pa.int64())],
            names=["conv_id", "turn", "role", "text", "edit", "fault", "illegal", "cost"])
        at += len(batch)


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its repaired turns, read as a stream."""
    done, now, before = [], None, []

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[]] * 9
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        starts = set(_conversation_starts(batch.column("conv_id"), before).tolist())
        before = [batch.column("conv_id")[-1].as_py()]
        for i, (conv, turn, role, text, edit, fault, illegal, cost) in enumerate(
                zip(*[c.to_pylist() for c in batch.columns], strict=True)):
            if i in starts:
                if now:
                    done.append(now.row())
                now = _Summary(conv)
            now.add(turn, role, text, edit, fault, illegal, cost)
        if len(done) > 5000:
            yield rows()
            done = []
    if now:
        done.append(now.row())
        yield rows()


class _Summary:
    def __init__(self, conv) -> None:
        self.conv, self.turns, self.low, self.high = conv, 0, None, None
        self.faults, self.illegal, self.cost, self.edits = dict.fromkeys(FAULTS, 0), 0, 0, []
        self.text, self.started = hashlib.sha256(), False

    def add(self, turn, role, text, edit, fault, illegal, cost) -> None:
        if turn is not None and turn != self.high:  # turns come in order
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += cost
        self.edits.append(edit)
        if edit != "D":
            self.text.update(f"{chr(10) * self.started}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.started = True

    def row(self) -> tuple:
        gaps = 0 if self.low is None else int(self.high - self.low) + 1 - self.turns
        return (self.conv, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.edits), self.text.hexdigest())


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, each with its code. One shuffle serves both sorts."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    shown = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(shown == "", 1).when(F.col("seen"), 2).when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.instr(F.lit("sua"), F.left("role", F.lit(1)))).otherwise(0)
    return (rows.withColumn("seen", seen).withColumn("code", (initial + 4 * fault).cast("int")).drop("seen")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Repair ``turns (conv_id, turn, role, text)``; returns every turn and the inserted ones, in order within each task.

    ``edit`` is K(eep), R(erole), D(elete) or I(nsert); ``role`` is the new one;
    ``fault`` is the first of blank, duplicate (role and text seen earlier) and
    truncated (no final ``.``, ``!`` or ``?``) that holds; ``illegal`` marks a role
    that cannot follow the one before. Turns are ordered by number, nulls first,
    then role and text. A null role or text is one space, a null conv_id is a
    conversation of its own, and other columns are ignored. A conversation is
    read as a stream, so its length is not bound by memory.
    """
    kinds = {f.name: f.dataType for f in turns.schema}
    schema = StructType([StructField("conv_id", kinds["conv_id"]), StructField("turn", kinds["turn"]),
                         *[StructField(c, StringType()) for c in ("role", "text", "edit", "fault")],
                         StructField("illegal", BooleanType()), StructField("cost", LongType())])
    return _in_order(turns).mapInArrow(repair_batches, schema)


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations (conv_id)``, the cheapest repair and a digest of its result.

    Counts ``gaps`` in the turn numbers, the three faults and ``illegal`` role
    changes. ``audit`` lists the edits, ``repaired_sha256`` digests the repaired
    ``role:text`` lines. A conversation without turns has zeros and an empty repair.
    """
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType),
                         *[StructField(c, LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    found = _in_order(turns).mapInArrow(lambda batches: _report(repair_batches(batches)), schema)
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = [F.coalesce(f.name, F.lit(0)).cast("long").alias(f.name) for f in schema.fields[1:7]]
    return (every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
