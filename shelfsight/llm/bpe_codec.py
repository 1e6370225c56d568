"""Byte-pair encoding and decoding.

A pre-token starts as a doubly linked list of single symbols. A priority
queue holds the merges that its neighbours allow, lowest rank first; taking
one joins two symbols and offers the merges with the new neighbours. Entries
whose symbols have changed since are skipped. Decoding concatenates the
vocabulary's strings and turns them back into bytes.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import slices, text_slices
from shelfsight.llm.text_chunks import ChunkMemo, Splitter, byte_symbols

#: Characters, or bytes of ids, that a task works on at a time.
SLICE_CHARS = 1_000_000


class Codec:
    """Encoder and decoder of one byte-level vocabulary file (the content of a ``tokenizers`` file)."""

    def __init__(self, json_text: str):
        spec = json.loads(json_text)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = Splitter(json_text)
        to_byte = byte_symbols()
        strings = {i: bytes(map(to_byte.__getitem__, s)) for s, i in self.ids.items() if s not in self.added}
        self.strings = strings | {i: s.encode() for s, i in self.added.items()}
        self.memo = ChunkMemo(lambda texts: [self._packed(t) for t in texts])
        self.pieces: dict[str, bytes] = {}

    def merge(self, token: str) -> list[str]:
        """The pieces of a pre-token."""
        symbols: list[str | None] = list(token)
        last = len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        ranks = self.ranks
        queue = [(ranks[pair], i, pair) for i, pair in enumerate(zip(token, token[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            _, i, pair = heappop(queue)
            j = after[i]
            if j == last or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heappush(queue, (ranks[new], i, new))
            h = before[i]
            if h >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heappush(queue, (ranks[new], h, new))
        return [s for s in symbols if s is not None]

    def _packed(self, text: str) -> bytes:
        out = []
        for token in self.split(text):
            if (ids := self.pieces.get(token)) is None:
                found = [self.added[token]] if token in self.added else [self.ids[s] for s in self.merge(token)]
                ids = struct.pack(f"<{len(found)}I", *found)
                if len(self.pieces) > self.memo.most:
                    self.pieces.clear()
                self.pieces[token] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return map(b"".join, self.memo.of(texts))

    def decode(self, ids: bytes) -> str:
        """The text behind ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(json_text: str) -> Codec:
    return Codec(json_text)


def encode(docs: DataFrame, json_text: str) -> DataFrame:
    """``doc_id`` and ``ids``, each text's token ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids; strings of special tokens
    inside a text become those tokens. Every row gets a row, repeated or not.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, most=SLICE_CHARS):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(codec(json_text).encode(texts), pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, json_text: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` decoded from ``ids``; null ids count as none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids", SLICE_CHARS):
                texts = [codec(json_text).decode(i or b"") for i in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, json_text: str) -> DataFrame:
    """As ``decode(encode(docs))``, in one step that holds one vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, most=SLICE_CHARS):
            ids = list(codec(json_text).encode(texts))
            decoded = pa.array(map(codec(json_text).decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip_digests(docs: DataFrame, json_text: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text, per document."""
    both = round_trip(docs, json_text)
    return both.select("doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
