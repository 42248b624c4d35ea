"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Each rule looks at one measure of a text and votes good, bad or nothing.
Expectation-maximisation over the counts of vote patterns estimates how
reliable every rule is and how common good texts are; a document is kept when
its posterior probability of being good reaches one half.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizreg.llm.word_hashing import window_hashes, word_hashes
from bizreg.llm.work_tables import stored

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a run of five that occurs at least twice in the text."""
    if len(words) < REPEAT_WINDOW:
        return 0
    windows = window_hashes(words, REPEAT_WINDOW)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.subtract.at(covered, np.flatnonzero(again) + REPEAT_WINDOW, 1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines), len(lines) - len(set(lines))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """Counts over whole texts; all are 0 for a null text."""
    rows = []
    for text, words in zip(texts, word_hashes(texts.tolist()), strict=True):
        text = text or ""
        n_lines, dup_lines = _repeated_lines(text)
        rows.append((len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), dup_lines,
                     repeated_words(words), n_lines, sum(map(text.count, ascii_uppercase)), sum(map(text.count, "!?"))))
    return pd.DataFrame(rows, columns=MEASURES)


def _vote(measure: Column, good_to: float, bad_from: float) -> Column:
    """+1 up to ``good_to``, -1 from ``bad_from`` on, 0 (abstain) between them or without a measure."""
    return F.when(measure <= good_to, 1).when(measure >= bad_from, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, as votes over the columns of :data:`MEASURES`."""
    def per(part: str, whole: str) -> Column:
        return F.col(part) / F.nullif(F.col(whole), F.lit(0))

    word_length = per("word_chars", "n_words")
    return {
        "symbols": _vote(per("n_symbols", "word_chars"), 0.01, 0.05),
        "symbol_words": _vote(per("n_symbols", "n_words"), 0.05, 0.3),
        "repeated_lines": _vote(per("n_dup_lines", "n_lines"), 0.05, 0.3),
        "repeated_words": _vote(per("n_repeat_words", "n_words"), 0.05, 0.2),
        "capitals": _vote(per("n_upper", "word_chars"), 0.05, 0.2),
        "shouting": _vote(per("n_marks", "n_words"), 0.05, 0.3),
        "length": F.when(F.col("n_words") >= 30, 1).when(F.col("n_words") < MIN_WORDS, -1).otherwise(0),
        "word_length": F.when(word_length.between(3, 10), 1).when((word_length < 2) | (word_length > 15), -1).otherwise(0),
    }


def learn_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Each vote pattern's probability of a good text.

    ``patterns`` holds one row of votes per distinct pattern. How often a rule
    votes good, bad or not at all in each class is re-estimated with the
    posteriors in turn. The start, good unless some rule says bad, fixes which
    class is which.
    """
    if not len(patterns):
        return np.zeros(0)
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)  # (patterns, rules, votes)
    weight = counts / counts.sum()
    posterior = np.where((patterns == -1).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        scores = []
        for share in (weight * posterior, weight * (1 - posterior)):
            chance = (np.tensordot(share, votes, axes=1) + 1e-3) / (share.sum() + 3e-3)
            scores.append(np.log(np.clip(share.sum(), 0.02, 0.98)) + np.tensordot(votes, np.log(chance), axes=2))
        posterior = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
    return posterior


def judge_quality(docs: DataFrame, measures: Callable[[str], Column] = text_measures) -> DataFrame:
    """Measure and judge ``docs (doc_id, text)``, one row per document.

    Columns: ``doc_id``, the measures, ``base_failed`` (too short, or too much
    of it repeated), ``p_good`` and ``kept``. A null or empty text fails.
    Only vote patterns, of which there are 3^8 at most, reach the driver.
    """
    measured = stored(docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*"), "text-measures")
    rules = rule_votes()
    pattern = F.concat(*[(v + 1).cast("string") for v in rules.values()])
    voted = measured.withColumn("votes", pattern)
    seen = sorted(map(tuple, voted.groupBy("votes").count().collect()))
    votes = np.array([[int(c) - 1 for c in p] for p, _ in seen]).reshape(len(seen), len(rules))
    posterior = learn_posteriors(votes, np.array([n for _, n in seen], dtype=float))
    table = docs.sparkSession.createDataFrame([(p, float(q)) for (p, _), q in zip(seen, posterior, strict=True)],
                                              "votes string, p_good double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (voted.join(F.broadcast(table), "votes").drop("votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    return (judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "p_good"))
