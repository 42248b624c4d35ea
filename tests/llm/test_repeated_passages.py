"""Removal of repeated passages against a plain version. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bizreg.llm import repeated_passages
from bizreg.llm.fm_index import FMIndex


def test_index_counts_every_pattern():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 4, rng.integers(3, 40)) for _ in range(60)]
    index = FMIndex(texts, 5)
    for m in (1, 2, 5):
        patterns = rng.integers(0, 5, (200, m))  # 4 never occurs
        low, high = index.search(patterns)
        assert (high - low).tolist() == [sum((t[i: i + m] == p).all() for t in texts for i in range(len(t) - m + 1)) for p in patterns]


def _plain(rows):
    """The rule itself: a window goes if its words also start in a document with a smaller id."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    holders = {}
    for i, w in words:
        for k in range(len(w) - 12):
            holders.setdefault(tuple(w[k: k + 13]), set()).add(i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - 12) for j in range(k, k + 13)
                if i is not None and any(h is not None and h < i for h in holders[tuple(w[k: k + 13])])}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowded", [3, 2000])
def test_passages_equal_a_plain_version(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rng = random.Random(5)

    def text(n):
        return " ".join(rng.choices([f"w{i}" for i in range(900)], k=n))

    passages = [text(n) for n in (13, 14, 30, 80)]
    rows = [(None, None), (None, passages[2]), (1, None), (2, ""), (3, " \n"), (4, "a " * 200), (5, "b a " + "a " * 90), (6, text(12)),
            (7, passages[3]), (7, passages[3]), (7, passages[2] + " x"), (8, passages[3].replace(" ", "\n\t")), (9, text(30_000) + " " + passages[0])]
    rows += [(10 + i, f"{text(rng.randint(0, 30))} {rng.choice(passages)} {text(rng.randint(0, 30))}") for i in range(60)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, starts int")
    got = repeated_passages.without_repeated_passages(docs).collect()
    assert sorted((tuple(r) for r in got), key=str) == _plain(rows)
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0
