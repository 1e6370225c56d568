"""Scores of documents under a bigram model with stupid backoff.

A word after another scores its relative frequency there, f(v w) / f(v); a
pair that the corpus does not hold backs off to a fixed share of the
word's own relative frequency (Brants et al., "Large Language Models in
Machine Translation", 2007). Counts cover the whole corpus and every word of
it; a word that the corpus does not hold counts as seen once.

The logarithm of a document's score is a sum of logarithms of counts: those of
its pairs, less those of the words that pairs begin with. Documents are exploded
into their words and pairs, joined to the table of counts and summed by document.
The most frequent words and pairs make up most of a text: their counts go along
to every task, which adds them up itself, so that no join has a hot key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import most_frequent, run_starts, stored, text_slices

#: Most frequent words and pairs, whose counts every task holds.
HEAD = 100_000
HEAD_PAIRS = 500_000

#: The share that a backed-off word keeps.
BACKOFF = 0.4

#: Stands for the second word of a single word in the table of counts.
ALONE = (1 << 63) - 1

_WORD = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _hashed(word: str) -> int:
    """A negative number for a word outside the head, the same as ``_hash_column`` gives."""
    return -1 - (xxhash.xxh64_intdigest(word, 42) >> 1)


def _hash_column(word: str) -> Column:
    return -1 - F.shiftrightunsigned(F.xxhash64(word), 1)


@dataclass
class Words:
    """The most frequent words: a number for each, the logarithms of their counts, and the number of words in the corpus."""

    numbers: dict[str, int]
    logs: np.ndarray
    total: int

    @property
    def log_total(self) -> float:
        return float(np.log(max(self.total, 1)))

    def log_counts(self, words: np.ndarray) -> np.ndarray:
        """The logarithm of each word's count, 0 for words outside the head."""
        out = np.zeros(len(words))
        out[words >= 0] = self.logs[words[words >= 0]]
        return out

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts in a row, as numbers or (negative) hashes, and each text's number of words."""
        split = [words(t) for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        flat, get = list(chain.from_iterable(split)), self.numbers.get
        found = np.fromiter((get(w, -1) for w in flat), np.int64, len(flat))
        rare = np.flatnonzero(found < 0)
        found[rare] = [_hashed(flat[i]) for i in rare]
        return found, lengths

    def pairs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of every pair of neighbours within a text, and the index of its text."""
        found, lengths = self.of(texts)
        return _neighbours(found, np.repeat(np.arange(len(lengths)), lengths))


def _neighbours(found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = text[1:] == text[:-1]
    return found[:-1][inside], found[1:][inside], text[1:][inside]


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows of ``columns``, and how often each comes."""
    order = np.lexsort(columns)  # sorted rows also take less space in a shuffle
    columns = [c[order] for c in columns]
    bounds = run_starts(*columns)
    return [c[bounds[:-1]] for c in columns], np.diff(bounds)


@dataclass
class Model:
    """The head of the vocabulary, and the table of all other words seen more than once: ``word`` (hash) and ``n``."""

    head: Words
    table: DataFrame


def learn_words(corpus: DataFrame, head: int = HEAD) -> Model:
    """Count every word of ``corpus.text``; up to ``head`` of the most frequent ones go along to every task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = Counter(chain.from_iterable(map(words, texts)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    table = stored(corpus.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = table.agg(F.sum("n")).first()[0] or 0
    known = most_frequent(table, "n", head).collect()
    logs = np.log(np.array([r["n"] for r in known], np.float64))
    rare = table.where("n > 1").join(F.broadcast(corpus.sparkSession.createDataFrame([(r["word"],) for r in known], "word string")), "word", "left_anti")
    # The logarithm of one is zero, so words seen once need no row.
    hashed = rare.groupBy(_hash_column("word").alias("word")).agg(F.sum("n").alias("n"))
    return Model(Words({r["word"]: i for i, r in enumerate(known)}, logs, total), hashed)


def count_pairs(corpus: DataFrame, model: Model) -> DataFrame:
    """The table of pair counts: ``first``, ``second`` (words as numbers or hashes) and ``n``."""
    head = model.head

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            (first, second), times = _distinct(*head.pairs(texts)[:2])
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(times)], ["first", "second", "n"])

    parts = corpus.select("text").mapInArrow(count, "first long, second long, n long")
    return parts.groupBy("first", "second").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, model: Model, pair_counts: DataFrame, all_known: bool = False) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` (natural logarithm of the product of word scores) of every document.

    A null or empty text has no words and scores 0. Rows that share an id are
    scored as one document, and so are rows without an id. ``all_known`` says
    that the corpus holds every pair of ``docs``, as it does if they are the
    corpus: a pair without a row then counts as seen once, so that
    ``pair_counts`` needs none for such pairs.
    """
    head = model.head
    size = len(head.logs)
    inside = pair_counts.where("first >= 0 and second >= 0")
    frequent = most_frequent(inside, "n", HEAD_PAIRS).select((F.col("first") * size + F.col("second")).alias("pair"), "n").orderBy("pair").toArrow()
    frequent_pairs, frequent_logs = frequent["pair"].to_numpy(), np.log(frequent["n"].to_numpy())

    def exploded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with what the task knows, and rows of the words and pairs whose counts it lacks.

        The value of the latter says how many times the logarithm of the count goes into the sum.
        """
        for part, texts in text_slices(batches):
            found, lengths = head.of(texts)
            text, ends, some = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths), lengths > 0
            # Each pair takes its first word's count off; the first word of a text has its own count.
            weight = np.full(len(found), -1.0)
            weight[(ends - lengths)[some]] += 1
            weight[ends[some] - 1] += 1
            known = np.bincount(text, weight * head.log_counts(found), len(lengths)) - some * head.log_total

            first, second, of = _neighbours(found, text)
            pair = np.where((first >= 0) & (second >= 0), first * size + second, -1)
            at = np.minimum(np.searchsorted(frequent_pairs, pair), max(len(frequent_pairs) - 1, 0))
            held = frequent_pairs[at] == pair if len(frequent_pairs) else np.zeros(len(pair), bool)
            known += np.bincount(of[held], frequent_logs[at[held]], len(lengths))
            (first, second, of), times = _distinct(first[~held], second[~held], of[~held])

            rare = np.flatnonzero((found < 0) & (weight != 0))
            spread = np.arange(len(lengths)) + int(lengths.sum()) * 1_000_003  # a document's own row has no word to be dealt by
            rows = pa.array(np.concatenate([np.arange(len(lengths)), text[rare], of]))
            words = pa.array(np.concatenate([lengths, np.zeros(len(rare) + len(of), np.int64)]))
            alone = pa.array(np.full(len(rare), ALONE))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(rows),
                    words,
                    pa.array(np.concatenate([known, weight[rare], times])),
                    pa.array(np.concatenate([spread, found[rare], first])),
                    pa.concat_arrays([pa.nulls(len(lengths), pa.int64()), alone, pa.array(second)]),
                ],
                ["doc_id", "n_words", "value", "first", "second"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(exploded, "doc_id long, n_words long, value double, first long, second long")
    counts = pair_counts.union(model.table.select("word", F.lit(ALONE), "n"))
    counts = counts.toDF("_first", "_second", "n")
    # Most pairs share their first word with many others: sorting by a hash first settles their order at once.
    same = F.xxhash64("first", "second") == F.xxhash64("_first", "_second")
    found = rows.join(counts, same & (F.col("first") == F.col("_first")) & (F.col("second") == F.col("_second")), "left")
    log = F.log(F.coalesce("n", F.lit(1)))
    value = F.when(F.col("second").isNull(), F.col("value")).otherwise(F.col("value") * log)
    if all_known:
        return found.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum(value).alias("log_score"))

    # A pair that the corpus lacks gets its first word's count back and backs off to the second word's.
    lacks = F.col("n").isNull() & (F.col("second") != ALONE)
    back_off = float(np.log(BACKOFF)) - head.log_total
    settled = F.struct(F.lit(None).cast("long").alias("word"), F.when(lacks, F.col("value") * back_off).otherwise(value).alias("value"), "n_words")
    one = [F.struct(F.col(w).alias("word"), F.col("value"), F.lit(0).cast("long").alias("n_words")) for w in ("first", "second")]
    parts = found.select("doc_id", F.inline(F.when(lacks, F.array(settled, *one)).otherwise(F.array(settled))))
    parts = stored(parts.groupBy("doc_id", "word").agg(F.sum("value").alias("value"), F.sum("n_words").alias("n_words")), "scores")
    numbered = docs.sparkSession.createDataFrame(pa.table({"word": np.arange(size), "n": np.exp(head.logs).round().astype(np.int64)}))
    backed = parts.where("word is not null").join(model.table.union(numbered), "word", "left").select("doc_id", F.col("value") * log, "n_words")
    both = parts.where("word is null").select("doc_id", "value", "n_words").union(backed)
    return both.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("value").alias("log_score"))
