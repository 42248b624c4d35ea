"""Conversation repair against a plain search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from bizreg.llm import conversation_repair
from bizreg.llm.conversation_repair import cheapest_edits

FOLLOWS = {"s": {""}, "u": {"", "s", "a"}, "a": {"u"}}


def _plain(turns: str) -> str:
    """Try every edit of every turn from left to right, with up to two insertions in a row."""
    @lru_cache(None)
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def take(cost, edit, rest):
            if rest:
                found.append((cost + rest[0], edit + rest[1]))
        for role in "ua":
            if last in FOLLOWS[role]:
                if inserted < 2:
                    take(3, "I", best(i, role, inserted + 1))
                if i < len(turns) and turns[i] != "x":
                    take(3 + 3 * turns[i].isupper(), "R", best(i + 1, role, 0))
        if i < len(turns):
            take(4, "D", best(i + 1, last, 0))
            if last in FOLLOWS.get(turns[i].lower(), ()):
                take(3 * turns[i].isupper(), "K", best(i + 1, turns[i].lower(), 0))
        return min(found, default=None)
    return best(0, "", 0)[1]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(1500):
        turns = "".join(rng.choice("ssuuuaaaSUAoOx") for _ in range(rng.randint(0, 9)))
        assert cheapest_edits(turns) == _plain(turns)
    long = "".join(rng.choice("suuaaUAx") for _ in range(300))
    assert cheapest_edits(long) == _plain(long)


def test_report_of_odd_conversations(spark, monkeypatch):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Yes?"), (2, 0, "user", "One."), (2, 0, "user", "One."),
            (2, 5, "assistant", "cut of"), (3, None, None, None), (3, None, "user", " \n"), (None, 1, "assistant", "Alone!"), (5, 2, "tool", "é.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, code string")
    ids = spark.createDataFrame([(4,), (4,), (1,), (2,), (3,), (None,), (5,)], "conv_id long")

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    want = {(1, 1, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Yes?")),
            (2, 4, 0, 1, 1, 1, 7, "KDK", digest("user:One.", "assistant:cut of")), (3, 0, 2, 0, 0, 1, 8, "DD", digest()),
            (None, 0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Alone!")), (5, 0, 0, 0, 0, 0, 4, "D", digest()),
            (4, 0, 0, 0, 0, 0, 0, "", digest())}
    assert {tuple(r) for r in conversation_repair.conversation_report(turns, ids).collect()} == want
    assert conversation_repair.conversation_report(turns.limit(0), ids.limit(0)).count() == 0


def test_long_conversations_pass_through_the_disk(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", 1000)
    n = 5000
    table = pa.table({"conv_id": [7] * n, "turn": range(n), "role": ["user", "assistant"] * (n // 2), "text": ["A long turn."] * n,
                      "code": pa.array([2, 3] * (n // 2), pa.int32())})
    out = pa.Table.from_batches(conversation_repair.repair_batches(table.to_batches(max_chunksize=100)))
    assert out.column("turn").to_pylist() == list(range(n)) and set(out.column("edit").to_pylist()) == {"K"}
