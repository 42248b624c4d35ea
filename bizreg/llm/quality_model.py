"""Grade documents with an ordinal regression over hashed words.

A cumulative-link model gives each text one score, the sum of its distinct
words' weights, and cuts the score's scale at ordered thresholds. All grades
share the weights; the chance of reaching each grade follows from the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from bizreg.llm.word_hashing import word_hashes

WEIGHT_BITS = 18
TRAINING_DOCS = 12_000  # the training sample's bound, about
MIN_DOCS_PER_WORD = 4  # rarer words get no weight
STEPS = 150
_PUNCTUATION = bytes(32 if chr(b) in "\"'()[]{}.,;:!?#*$%&|<>=_/\\~`^+-" else b for b in range(256))
_SHAPES = [(b"#*$%&|<>", 0.02), (b"!?", 0.03), (ascii_uppercase.encode(), 0.2), (b"0123456789", 0.2)]


def text_features(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct features: hashed lower-cased words, and flags for texts full of symbols, marks, capitals or digits."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    found = []
    for data, words in zip(raw, word_hashes([d.translate(_PUNCTUATION) for d in raw], fold_case=True), strict=True):
        flags = [k for k, (chars, share) in enumerate(_SHAPES)
                 if sum(data.count(c) for c in chars) > share * max(1, len(data))]
        hashed = (words >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)
        found.append(np.unique(np.append(hashed, np.array(flags, dtype=np.int32))))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``weights`` per feature and ascending ``thresholds`` between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, features: list[np.ndarray]) -> np.ndarray:
        """The chance of each grade from 1 up, or better, per text."""
        scores = np.array([self.weights[f].sum() for f in features])
        return _sigmoid(scores[:, None] - self.thresholds[None])


def fit(features: list[np.ndarray], grades: np.ndarray, n_grades: int, penalty: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam over the whole sample."""
    model = OrdinalModel(np.zeros(1 << WEIGHT_BITS), np.linspace(-1, 1, n_grades - 1))
    if not features:
        return model
    docs = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate(features)
    frequent = np.bincount(columns, minlength=1 << WEIGHT_BITS) >= min(MIN_DOCS_PER_WORD, len(features))
    docs, columns = docs[frequent[columns]], columns[frequent[columns]]
    used, columns = np.unique(columns, return_inverse=True)
    weights, cuts = np.zeros(len(used)), model.thresholds
    moments = [np.zeros(len(used)), np.zeros(len(used)), np.zeros(n_grades - 1), np.zeros(n_grades - 1)]
    for step in range(1, STEPS + 1):
        scores = np.bincount(docs, weights[columns], minlength=len(features))
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        above, below = _sigmoid(edges[grades + 1] - scores), _sigmoid(edges[grades] - scores)
        above[grades == n_grades - 1], below[grades == 0] = 1, 0
        chance = np.maximum(above - below, 1e-9)
        pull = (above + below - 1) / len(features)  # gradient of the log-likelihood by the score
        to_weights = np.bincount(columns, pull[docs], minlength=len(used)) - penalty * weights
        to_edges = np.zeros(n_grades + 1)
        np.add.at(to_edges, grades + 1, above * (1 - above) / chance / len(features))
        np.add.at(to_edges, grades, -below * (1 - below) / chance / len(features))
        for value, grad, m, v in ((weights, to_weights, *moments[:2]), (cuts, to_edges[1:-1], *moments[2:])):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value += 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
        cuts.sort()
    model.weights[used] = weights
    return model


def graded_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most about ``TRAINING_DOCS`` labelled documents.

    Grades: 0 toxic, 1 harmless but of low quality, 2 good. Labels with a null are left out.
    """
    rated = labels.where("doc_id is not null and quality is not null and toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 1, 2).otherwise(1).alias("grade"))
    share = min(1.0, TRAINING_DOCS / max(1, rated.count()))
    chosen = F.broadcast(rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003))  # bounded above

    @F.pandas_udf(ArrayType(IntegerType()))
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(text_features(texts.tolist()))

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "grade", hashed("text").alias("f")).toPandas()
    rows = rows.sort_values("doc_id")
    return [np.asarray(f, dtype=np.int32) for f in rows["f"]], rows["grade"].to_numpy(dtype=int)


def with_grades(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_harmless`` (grade 1 or better), ``p_good`` (grade 2) and ``kept``.

    A null or empty text is graded by the thresholds alone and never kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    @F.pandas_udf(StructType([StructField("p_harmless", DoubleType()), StructField("p_good", DoubleType())]))
    def grade(texts: pd.Series) -> pd.DataFrame:
        chances = OrdinalModel(*shared.value).reaching(text_features(texts.tolist()))
        return pd.DataFrame({"p_harmless": chances[:, 0], "p_good": chances[:, -1]})

    graded = docs.withColumn("_grade", grade("text")).withColumns(
        {"p_harmless": F.col("_grade.p_harmless"), "p_good": F.col("_grade.p_good")}).drop("_grade")
    return (graded.withColumn("expected_grade", F.col("p_harmless") + F.col("p_good"))
            .withColumn("kept", (F.col("p_good") >= 0.5) & (F.coalesce(F.length(F.trim("text")), F.lit(0)) > 0)))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade and chances, from a model fitted to the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(*graded_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), 3)
    return with_grades(docs.select("doc_id", "text"), model).drop("text")
