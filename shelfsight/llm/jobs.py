"""Jobs over the stored tables: each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import (
    bpe_codec,
    fingerprints,
    language_id,
    line_dedup,
    long_repeats,
    ngram_lm,
    packing,
    page_text,
    simhash_dedup,
    token_counts,
    vector_dedup,
)
from shelfsight.llm.common import read, stored
from shelfsight.llm.text_chunks import tokenizer_json

#: Vocabulary files that the jobs use, in the folder that TOKENIZER_DIR names.
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

#: Documents with more tokens do not fit a short training context.
TOKEN_LIMIT = 512


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has, and where these stood."""
    found = line_dedup.remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_dedup.near_duplicates(read(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a short context."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_json(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.round_trip_digests(read(spark, data_dir, "documents"), tokenizer_json(BYTE_VOCABULARY))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_json(WORD_VOCABULARY))


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third is replaced, with their likeness."""
    return fingerprints.edit_sensitivity(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    prototypes = language_id.learn(docs.where(~held_out))
    return language_id.predict(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score and perplexity of every document under a bigram model of the whole corpus."""
    docs = read(spark, data_dir, "documents")
    model = ngram_lm.learn_words(docs)
    pairs = stored(ngram_lm.count_pairs(docs, model).where("n > 1"), "pairs")
    scores = ngram_lm.score(docs, model, pairs, all_known=True)
    return scores.withColumn("perplexity", F.exp(-F.col("log_score") / F.nullif("n_words", F.lit(0))))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes because it stands elsewhere too, and a digest of what is left."""
    found = long_repeats.remove_long_repeats(read(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    n_spans = F.size("removed").cast("long")
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), n_spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
