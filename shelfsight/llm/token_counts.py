"""Token counts of documents without tokenising them one by one.

A tokenizer splits text into pre-tokens (words with their space, numbers,
punctuation) before it cuts these into pieces. The distinct pre-tokens of the
corpus are collected and their pieces counted once. Documents then become
frequencies of pre-tokens, which are joined to those counts and summed; no
token ids are made.

Pre-tokens follow Zipf's law: a small head covers most of every document. The
head, of fixed size, goes along to every task and is summed there, so only
rare pre-tokens are shuffled for the join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import most_frequent, stored, text_slices
from shelfsight.llm.text_chunks import ChunkMemo, Splitter, chunks, tokenizer

#: Most frequent pre-tokens that every task holds.
HEAD = 50_000

#: Distinct chunks of text that a Python worker remembers.
HELD = 600_000


@lru_cache(maxsize=1)
def _splitter(json_text: str) -> Splitter:
    return Splitter(json_text)


@lru_cache(maxsize=1)
def _weighed(json_text: str, common: tuple[tuple[str, int], ...]) -> ChunkMemo:
    """For each chunk of text the pieces of its common pre-tokens, and its other pre-tokens."""
    split, pieces = _splitter(json_text), dict(common)

    def weigh(text: str) -> tuple[int, tuple[str, ...]]:
        tokens = split(text)
        return sum(pieces.get(t, 0) for t in tokens), tuple(t for t in tokens if t not in pieces)

    return ChunkMemo(lambda texts: [weigh(t) for t in texts], HELD)


def vocabulary(docs: DataFrame, json_text: str) -> DataFrame:
    """``token``, ``times`` (in the whole corpus) and ``pieces`` of every distinct pre-token."""

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen, found = _splitter(json_text), Counter(), Counter()

        def tokens() -> pa.RecordBatch:
            for chunk, times in seen.items():
                for token in split(f" {chunk}"):
                    found[token] += times
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["token", "times"])

        for _, texts in text_slices(batches):
            parts = [chunks(t) for t in texts]
            found.update(chain.from_iterable(split(p.pop(0)) for p in parts))
            seen.update(chain.from_iterable(parts))
            if len(seen) > HELD:
                yield tokens()
                seen, found = Counter(), Counter()
        yield tokens()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(json_text)
        added = {t.content for t in tok.get_added_tokens_decoder().values()}
        for batch in batches:
            pieces = [1 if t in added else len(tok.model.tokenize(t)) for t in batch["token"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["token"], batch["times"], pa.array(pieces, pa.int64())], ["token", "times", "pieces"])

    found = docs.select("text").mapInArrow(distinct, "token string, times long")
    return found.groupBy("token").agg(F.sum("times").alias("times")).mapInArrow(count, "token string, times long, pieces long")


def count_tokens(docs: DataFrame, json_text: str, head: int = HEAD) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``json_text`` is the content of a ``tokenizers`` file. Counts equal the
    library's without added begin or end tokens; strings of special tokens
    inside a text count as those tokens. A null text counts as empty. Every
    row gets a row of its own, also where rows repeat an id or a whole document.
    """
    counts = stored(vocabulary(docs, json_text), "vocabulary")
    common = tuple(map(tuple, most_frequent(counts, "times", head).select("token", "pieces").collect()))

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _weighed(json_text, common)
        for part, texts in text_slices(batches):
            rows, tokens, times, known = [], [], [], []
            for row, parts in enumerate(memo.of(texts)):
                summed, others = zip(*parts)
                rare = Counter(chain.from_iterable(others))
                rows += [row] * (len(rare) + 1)
                tokens += [None, *rare]  # the row without a token comes once for each copy of a document
                times += [0, *rare.values()]
                known += [sum(summed), *[0] * len(rare)]
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(at), part["n_bytes"].take(at), part["key"].take(at), pa.array(tokens, pa.string()), pa.array(times, pa.int32()), pa.array(known, pa.int64())],
                ["doc_id", "n_bytes", "key", "token", "times", "known"],
            )

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(text).alias("key"))
    rows = keyed.mapInArrow(frequencies, "doc_id long, n_bytes long, key long, token string, times int, known long")
    # A document's own row has no token; a string that is no pre-token spreads such rows over the partitions.
    rows = rows.withColumn("token", F.coalesce("token", F.concat(F.lit("\0 "), F.col("key").cast("string"))))
    found = rows.join(counts.select(F.col("token").alias("t"), "pieces"), F.col("token") == F.col("t"), "left")
    total = F.sum(F.col("known") + F.col("times") * F.coalesce("pieces", F.lit(0)))
    summed = found.groupBy("doc_id", "key", "n_bytes").agg(total.alias("n_tokens"), F.count_if(F.col("times") == 0).alias("copies"))
    each = summed.withColumn("n_tokens", F.expr("n_tokens div copies")).withColumn("copy", F.explode(F.expr("array_repeat(0, int(copies))")))
    return each.select("doc_id", "n_bytes", "n_tokens")
