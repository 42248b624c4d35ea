"""Operators on small tables with odd rows, against brute-force versions. All texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizreg.llm import decontaminate, near_dedup, packing, quality_rules, url_filter, warc

DOCS = "doc_id long, text string, doc string"  # the extra column must not matter


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choices(vocabulary, k=120) for _ in range(12)]
    out = [(None, None), (1, None), (2, ""), (3, " \n"), (4, "short"), (5, "SHORT"), (6, " ".join(base[0])), (6, " ".join(base[0]))]
    for i in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append((10 + i, " ".join(words)))
    return out


def test_components_equal_brute_force(spark, rows):
    sets = [frozenset(tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))) if (w := _words(t)) else frozenset() for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {c: min((r[0] for r, x in zip(rows, label, strict=True) if x == c and r[0] is not None), default=None) for c in label}
    want = sorted(((r[0], len(s), ids[c]) for r, s, c in zip(rows, sets, label, strict=True)), key=str)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    got = near_dedup.near_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=str) == want
    clashing = docs.withColumnsRenamed({"doc": "id"}).withColumns({"hash": F.lit(1), "text_hash": F.lit("y")})
    kept = near_dedup.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns and kept.count() == len({x for x in ids.values()} | {None})
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_packing_places_every_piece(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(999, "long text " * 3000, "x")], DOCS)
    got = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    per = got.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert per.where("n <> end or n > 2048").count() == 0
    assert got.where("length * 4 <> octet_length(tokens)").count() == 0
    assert got.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_short_documents_fill_their_sequences(spark):
    docs = spark.range(0, 12_500, 1, 4).selectExpr("id as doc_id", "'word' as text")
    got = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = got.agg(F.count("*").alias("pieces"), F.sum("length").alias("tokens"), F.countDistinct("sequence_id").alias("n")).first()
    assert size["pieces"] == 12_500 and size["n"] == -(-size["tokens"] // 2048)


def test_crossover_packs_what_best_fit_cannot():
    lengths = np.array([54, 31, 37, 59, 56, 48, 16, 44, 30, 56, 18, 25, 22, 38, 45, 30, 39, 49, 21, 51, 30, 15, 28, 41])
    plain = packing.best_fit([], list(range(24)), lengths.tolist(), 100)
    evolved = packing.evolve(lengths, [plain], 100, seed=1)
    assert len(plain) == 10 and len(evolved) == packing.fewest_possible(lengths, 100) == 9
    assert sorted(i for group in evolved for i in group) == list(range(24))
    assert all(lengths[group].sum() <= 100 for group in evolved)


def test_packing_evolves_blocks_that_best_fit_leaves_open(spark):
    docs = spark.createDataFrame([(i, "word " * (n - 1)) for i, n in enumerate([60, 60, 45, 45, 45, 45, 30, 30, 20, 20])],
                                 "doc_id long, text string")
    got = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=100).collect()
    assert len(got) == 10
    filled = {}
    for r in got:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(sum(n for _, n in sorted(places)[:k]) == at for places in filled.values() for k, (at, _) in enumerate(sorted(places)))
    assert max(sum(n for _, n in places) for places in filled.values()) <= 100
    assert packing.pack(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).isEmpty()


def test_contamination_spans(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = [(1, f"x y {item.upper()}! z", "a"), (2, " ".join(item.split()[:12]), "a"), (3, "Two words", "a"), (4, None, "a"), (5, "é É", "a")]
    bench = spark.createDataFrame([(7, item), (8, "two, words"), (9, ""), (None, None), (10, item)], "item_id long, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(docs, DOCS), bench)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()}
    assert got == {1: (23, 20, [7, 10], True), 2: (12, 0, [], False), 3: (2, 2, [8], True), 4: (0, 0, [], False), 5: (2, 0, [], False)}
    assert decontaminate.find_contamination(spark.createDataFrame(docs, DOCS), bench.limit(0)).where("n_hit > 0").count() == 0


def _plain_contamination(docs, items):
    """The rule itself: (n_words, n_hit, items found) of each text."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k: k + 13]), set()).add(item)
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k: k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        out.append((i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def test_contamination_equals_a_plain_version(spark):
    rng = random.Random(8)
    items = [(k, " ".join(rng.choices("abcdefgh", k=rng.choice([0, 2, 5, 13, 14, 30])))) for k in range(12)]
    docs = [(k, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))) + rng.choice(["", "! ", "-"]) + rng.choice(items)[1].upper())
            for k in range(80)] + [(None, items[3][1]), (90, None), (91, "Z \u00c9 " * 20_000)]
    names = "doc_id long, text string, id string, hash int, score double"
    table = spark.createDataFrame([(*d, "x", 1, 0.5) for d in docs], names)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(table, bench).collect()
    want = _plain_contamination(docs, items)
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got), key=str) == sorted(want, key=str)
    kept = decontaminate.drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted(
        ((*d, "x", 1, 0.5) for d, w in zip(docs, want, strict=True) if not w[4]), key=str)


def test_bitmaps_grow_with_the_windows():
    sizes = [decontaminate.slot_count(n) for n in (0, 10_000, 200_000, 10**9)]
    assert sizes == [1 << 19, 1 << 19, 1 << 21, 1 << 24]


def test_archives_return_payloads(spark, tmp_path):
    trap = "a WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n" + "é" * 60
    pages = [(1, "u\r\nx", trap), (2, None, None), (3, "v", "WARC/1.1\r\n" * 3), (5, "v", "q" * 200), (6, "w", "q" * 200)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).select(warc.header_field("WARC-Record-ID").alias("id"), "payload").collect()
    assert {r["id"]: r["payload"] for r in got} == {f"<urn:page:{i}>": "" if i == 6 else h or "" for i, _, h in pages}


def test_url_rules_and_templates(spark):
    urls = [(1, "http://A.example.com/en/1"), (2, "http://www.example.com/en/1?x"), (3, "https://b.net/es/2#a"), (4, None),
            (5, "no scheme"), (6, "http://com"), (7, "http://c.org/x/9"), (7, "http://c.org/x/9")]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), url_filter.RULES).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in got if r["page_id"] < 4) == [
        (1, "a.example.com", "/en/1", "example.com/en/", "block"), (2, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "b.net", "/es/2", "net/es/", "block")]
    assert len(got) == 8 and all(r["rule"] is None and r["verdict"] == "allow" for r in got if r["page_id"] > 3)


def test_templates_reject_unlisted_urls(spark):
    paths = ["p/1/view", "p/2/view", "p/3/view", "p/4/view", "q/4/view", "p/4/edit"]
    urls = [(i, f"http://x.org/{path}") for i, path in enumerate(paths)]
    rules = {f"x.org/p/{i}/": "block" for i in (1, 2, 3)}
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()
    assert {r["page_id"]: (r["rule"] is None, r["verdict"]) for r in got if r["page_id"] > 2} == {
        3: (True, "block"), 4: (True, "allow"), 5: (True, "allow")}


def test_many_unlabelled_names_share_a_template(spark):
    paths = [f"news/title-{'abcdefghijklmnop'[i % 16]}{'abcdefghijklmnop'[i // 16]}" for i in range(150)] + ["news/bad/x", "about/us"]
    urls = [(i, f"http://x.org/{path}") for i, path in enumerate(paths)]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), {"x.org/news/bad/": "block"}).collect()
    assert len(got) == 152 and len({r["template"] for r in got}) == 3
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {150}


def test_templates_reach_as_deep_as_the_rules(spark):
    paths = [*[f"a/b/c/bad/{i}" for i in range(8)], "a/b/c/good/1"]
    urls = [(i, f"http://x.org/{path}") for i, path in enumerate(paths)]
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), {"x.org/a/b/c/bad/": "block"}).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "allow"} == {8}


def test_quality_of_odd_rows(spark, rows):
    got = quality_rules.judge_quality(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)).collect()
    assert len(got) == len(rows)
    assert all(r["base_failed"] and not r["kept"] for r in got if r["n_words"] < 10)
    assert all(r["kept"] for r in got if r["n_words"] == 120)
