"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet before the next one reads it. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import language_id, line_dedup, packing, simhash_dedup
from shelfsight.llm.common import read, stored
from shelfsight.llm.jobs import WORD_VOCABULARY
from shelfsight.llm.text_chunks import tokenizer_json


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages: no text, no letters, or letters like none of them.

    Prototypes are learned from the documents' own labels. The kept rows are
    unchanged; without any label all documents stay.
    """
    return language_id.keep_determined(docs, language_id.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group, the one with the smallest id."""
    return simhash_dedup.keep_one_of_each(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines and sentences that an earlier document has out of the text and count its characters anew."""
    hidden = docs.withColumnRenamed("removed", "_removed_column")  # the operator's own name for its spans
    found = line_dedup.remove_repeated_lines(hidden)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = F.when(F.size("removed") > 0, F.char_length("text").cast(kind))
        found = found.withColumn("n_chars", F.coalesce(changed, F.col("n_chars")))
    return found.drop("removed").withColumnRenamed("_removed_column", "removed").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return packing.pack(docs, tokenizer_json(WORD_VOCABULARY))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated lines", drop_repeated_lines),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
