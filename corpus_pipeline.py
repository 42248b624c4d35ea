"""Turn a document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result
is written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm import decontaminate, language_id, near_dedup, packing, pseudonyms
from bizreg.llm.work_tables import stored

NEAR_DUPLICATE = Fraction(8, 10)  # similarity from which only one of two documents is worth training on


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Predict every document's language, which becomes its ``lang``; texts in no language go.

    Without labels to learn from, documents keep the ``lang`` they have, and only texts without letters go.
    """
    net = language_id.trained_on(docs)
    if not net.languages:
        return docs.where(language_id.has_letters("text"))
    judged = docs.select(F.struct("*").alias("row"), language_id.language_of(net)("text")["lang_pred"].alias("language"))
    return (judged.where(F.col("language") != language_id.UNKNOWN)
            .select(*[F.col("language").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return near_dedup.drop_near_duplicates(docs, NEAR_DUPLICATE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms and count their characters again."""
    new = docs.select(F.struct("*").alias("row"), "text").transform(pseudonyms.with_pseudonyms, pseudonyms.session_key(spark))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return new.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
