"""Language identification with a small convolutional network over bytes, trained in numpy.

Texts are cut into windows of fixed length. Filters of several widths slide
over the embedded bytes of a window, each filter's highest response is kept,
and a softmax layer turns the responses into language probabilities. A text's
prediction averages all its windows, so every byte counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 10
EMBEDDING = 8
TRAINING_DOCS_PER_LANGUAGE = 600  # the training sample's bound
SAMPLES_PER_DOC = 3
TRAINING_STEPS = 400
BATCH = 96
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")  # and some numbers
_CHUNK = 2048


@dataclass
class ByteNetwork:
    """Learned weights. ``filters[i]`` has shape (width, embedding, filters)."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """Each filter position's response to each byte value."""
        return [[self.embedding @ position for position in f] for f in self.filters]

    def responses(self, windows: np.ndarray, tables: list[list[np.ndarray]], where: bool = False):
        """Highest response per filter, shape (windows, all filters), and where it was found."""
        best, places = [], []
        for table in tables:
            n = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :n], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k: k + n], axis=0)
            best.append(total.max(axis=1))
            if where:
                places.append(total.argmax(axis=1))
        return np.concatenate(best, axis=1), places

    def log_probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        found = np.concatenate([self.responses(windows[at: at + 128], tables)[0] for at in range(0, len(windows), 128)])
        return _log_softmax(np.maximum(found, 0) @ self.output + self.bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def windows_of(text: str) -> np.ndarray:
    """The whole lower-cased text as rows of ``WINDOW_BYTES`` bytes, the last one padded with zeros."""
    data = text.lower().encode("utf-8", "surrogatepass")
    padded = np.zeros(-(-len(data) // WINDOW_BYTES) * WINDOW_BYTES, dtype=np.uint8)
    padded[: len(data)] = np.frombuffer(data, dtype=np.uint8)
    return padded.reshape(-1, WINDOW_BYTES)


def train(texts: list[str], languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts with Adam on random batches of windows."""
    names = sorted(set(languages))
    cut = [windows_of(t) for t in texts]
    x = np.concatenate(cut) if cut else np.zeros((0, WINDOW_BYTES), np.uint8)
    y = np.repeat([names.index(v) for v in languages], [len(c) for c in cut]).astype(int)
    rng = np.random.default_rng(seed)
    net = ByteNetwork(names, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                      [rng.normal(0, 0.4, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                      np.zeros(len(names), dtype=np.float32))
    if len(names) < 2:
        return net
    by_language = [np.flatnonzero(y == k) for k in range(len(names))]
    params = [net.embedding, *net.filters, net.output, net.bias]
    mean, var = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, TRAINING_STEPS + 1):
        rows = np.concatenate([rng.choice(r, BATCH // len(names) + 1) for r in by_language])
        windows = x[rows]
        found, places = net.responses(windows, net.tables(), where=True)
        hidden = np.maximum(found, 0)
        error = np.exp(_log_softmax(hidden @ net.output + net.bias))
        error[np.arange(len(rows)), y[rows]] -= 1
        error /= len(rows)
        back = (error @ net.output.T) * (found > 0)
        grads = [np.zeros_like(net.embedding), *[np.zeros_like(f) for f in net.filters], hidden.T @ error, error.sum(axis=0)]
        for i, place in enumerate(places):
            part = back[:, i * FILTERS: (i + 1) * FILTERS]
            for k in range(WIDTHS[i]):
                seen = np.take_along_axis(windows, place + k, axis=1)  # (rows, filters)
                grads[1 + i][k] = np.einsum("rfe,rf->ef", net.embedding[seen], part)
                np.add.at(grads[0], seen, part[:, :, None] * net.filters[i][k].T[None])
        rate = 0.01 * (1 - step / (TRAINING_STEPS + 1))
        for p, g, m, v in zip(params, grads, mean, var, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def predict(net: ByteNetwork, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Each text's language and its probability; unknown with probability 0 for a text without letters."""
    tables = net.tables()
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not net.languages:
        return names, scores
    pending: list[tuple[int, np.ndarray]] = []

    def settle() -> None:
        if not pending:
            return
        logs = net.log_probabilities(np.concatenate([w for _, w in pending]), tables)
        starts = np.cumsum([0, *[len(w) for _, w in pending]])[:-1]
        means = np.add.reduceat(logs, starts, axis=0) / np.array([[len(w)] for _, w in pending])
        chances = np.exp(_log_softmax(means))
        for (i, _), row in zip(pending, chances, strict=True):
            names[i], scores[i] = net.languages[int(row.argmax())], float(min(1.0, row.max()))
        pending.clear()

    held = 0
    for i, text in enumerate(texts):
        if has_letter(text):
            pending.append((i, windows_of(text)))
            held += len(pending[-1][1])
            if held >= _CHUNK:
                settle()
                held = 0
    settle()
    return names, scores


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter; numbers such as a half or a raised two are none."""
    return bool(text) and any(m[0].isalpha() for m in _LETTER.finditer(text))


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Short random passages of about ``TRAINING_DOCS_PER_LANGUAGE`` documents ``(doc_id, text, lang)`` per language."""
    docs = docs.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    chance = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, TRAINING_DOCS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    places = [F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.lit(1), F.length("text") - 240)).cast("int") + 1,
                          F.lit(240)) for k in range(SAMPLES_PER_DOC)]
    rows = docs.where(draw < chance[F.col("lang")]).select("lang", F.explode(F.array(*places)).alias("passage")).collect()
    rows.sort()
    return [r["passage"] for r in rows], [r["lang"] for r in rows]


@F.pandas_udf(BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text holds a letter; false for a null text."""
    return texts.map(has_letter).astype(bool)


def language_of(net: ByteNetwork) -> Callable[[str], Column]:
    """A function of a text column: its language and the score, as a struct ``lang_pred, score``."""
    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(net, texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Spark copies an expression into the filters on its result, and would judge every text twice; not one marked so.
    return judge.asNondeterministic()


def held_out(doc_id: str = "doc_id"):
    """The fifth of documents that training never sees, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def trained_on(docs: DataFrame) -> ByteNetwork:
    """A network fitted to the labelled documents that are not held out."""
    return train(*labelled_sample(docs.where(~held_out())))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    net = trained_on(docs)
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(net)("text").alias("judged"))
            .select("doc_id", "held_out", "judged.*"))
