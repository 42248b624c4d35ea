"""Stages of the corpus pipeline on small tables. All texts are made up."""

from __future__ import annotations

import random
import re

import corpus_pipeline


def test_near_copies_from_four_fifths_on_go(spark):
    words = [f"w{i}" for i in range(94)]  # 90 shingles
    copies = {1: words, 2: [*words[:-9], *"abcdefghi"], 3: [*words[:-11], *"jklmnopqrst"]}  # 81 and 79 shared with 1
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in copies.items()], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]  # 81/99 is above 0.8, 79/101 below


def test_documents_without_any_label_stay(spark):
    rows = [(1, "plain words", None), (2, "été", None), (3, "12 _ 3!", None), (4, "", None), (5, None, None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[5]}
    assert corpus_pipeline.identify_languages(spark, docs.where("text is null"), "").count() == 0


def test_whole_run(spark, tmp_path):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ei", "ung", "ver"]}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(60))

    rows = [(i, text(lang := rng.choice(["aa", "bb"])), lang if i % 3 else None) for i in range(200)]
    item = text("aa")
    rows += [(300, rows[0][1], "aa"), (301, item, "aa"), (302, "12 \u00bd", "aa"), (303, None, None),
             (304, text("bb") + " call +1 (017) 555-7713", None)]
    docs = spark.createDataFrame([(*r, "web", 1, 0.25, "x", 7) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double, id string, hash int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns and {(r["score"], r["id"], r["hash"]) for r in kept.collect()} == {(0.25, "x", 7)}, name
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(found) == {*range(200), 304}
    assert "555-7713" not in found[304]["text"] and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", found[304]["text"])
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(found)
