"""Packing of tokenised documents into training sequences of one length.

Documents are cut into full windows and a rest. How the rests combine is
decided on their length histogram alone, which has at most one entry per
length whatever the corpus holds: combinations of two or three lengths that
fill a window exactly are enumerated, their repeat counts are solved by
non-negative least squares against the histogram and rounded, and what is
left over is packed greedily. Each piece then finds its place by its rank
among the pieces of its length, so the assignment is one distributed pass.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.common import held, stored, text_slices
from shelfsight.llm.text_chunks import ChunkMemo, Splitter, chunks, plain_chunks, tokenizer

WINDOW = 2_048

#: The token that ends every document.
END_ID = 1

#: Words whose ids a Python worker remembers.
HELD = 600_000

#: Pieces that are ranked together in one task.
RANKED_TOGETHER = 50_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _ids(json_text: str) -> ChunkMemo:
    split, model = Splitter(json_text), tokenizer(json_text).model
    known: dict[str, bytes] = {}

    def ids(token: str) -> bytes:
        if (found := known.get(token)) is None:
            if len(known) > HELD:
                known.clear()
            ids = [split.added[token]] if token in split.added else [t.id for t in model.tokenize(token)]
            found = known[token] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    return ChunkMemo(lambda texts: [b"".join(map(ids, split(t))) for t in texts], HELD, plain_chunks if split.drops_space else chunks)


def known_ids(json_text: str) -> ChunkMemo:
    """Token ids of chunks of text, remembered while a Python process packs."""
    return held(("token ids", json_text), lambda: _ids(json_text))


def cut(docs: DataFrame, json_text: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``window`` tokens, with the CRC-32 of their ids; every document ends with ``end_id``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        known = known_ids(json_text)
        for part, texts in text_slices(batches):
            rows, pieces = [], []
            for row, parts in enumerate(known.of(texts)):
                ids = b"".join([*parts, end])
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append(row)
                    pieces.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            numbers = np.array(pieces, np.int64).reshape(-1, 4)
            columns = [part["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(c) for c in numbers.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def combinations_filling(window: int, present: np.ndarray, spread: int = 48) -> np.ndarray:
    """Rows of three lengths that sum to ``window``; 0 stands for no piece.

    All pairs, and the triples whose middle length is one of ``spread`` evenly chosen ones.
    """
    there = np.zeros(window + 1, bool)
    there[present] = True
    some = present[np.linspace(0, len(present) - 1, min(spread, len(present))).astype(int)]
    pairs = np.stack([present, np.zeros_like(present), window - present], 1)
    triples = np.stack([np.repeat(present, len(some)), np.tile(some, len(present))], 1)
    triples = np.column_stack([triples, window - triples.sum(1)])
    both = np.sort(np.concatenate([pairs, triples[triples[:, 2] > 0]]), axis=1)
    return np.unique(both[there[both[:, 2]] & there[both[:, 1]] & (there[both[:, 0]] | (both[:, 0] == 0))], axis=0)


def solve_repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the length histogram ``counts``.

    Projected gradient steps, each scaled by how many lengths a combination
    has and by how many combinations share a length.
    """
    used = (combos > 0).astype(float)
    shared = np.maximum(np.bincount(combos.ravel(), used.ravel(), len(counts)), 1)
    x = np.zeros(len(combos))
    for _ in range(steps):
        residual = (counts - np.bincount(combos.ravel(), (x[:, None] * used).ravel(), len(counts))) / shared
        residual[0] = 0
        x = np.maximum(0, x + residual[combos].sum(1) / used.sum(1))
    return x


def plan(counts: np.ndarray, window: int = WINDOW) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each, using up ``counts`` (pieces by length) exactly."""
    left = counts.astype(np.int64).copy()
    out = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    present = np.flatnonzero(left)

    def take(pattern: list[int], most: float) -> None:
        need = Counter(pattern)
        times = int(min(most, *(left[n] // k for n, k in need.items())))
        if times > 0:
            out.append((pattern, times))
            for n, k in need.items():
                left[n] -= k * times

    if len(present):
        combos = combinations_filling(window, present)
        repeats = np.rint(solve_repeats(combos, left.astype(float)))
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            take([int(n) for n in combos[i] if n], repeats[i])
    while left.any():
        pattern, room = [], window
        while room and len(fits := np.flatnonzero(left[: room + 1])):
            pattern.append(int(fits[-1]))
            left[fits[-1]] -= 1
            room -= pattern[-1]
        np.add.at(left, pattern, 1)
        take(pattern, float("inf"))
    return out


def _places(patterns: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: where ranked pieces of a length go."""
    rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, json_text: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``start`` and ``length`` say which of the document's tokens the piece
    holds, ``sequence_id`` and ``offset`` where it goes. Pieces fill their
    sequence from 0 without gaps. A null or empty text is a document of
    ``end_id`` alone. Rows that repeat an id are packed like any others.
    """
    pieces = stored(cut(docs, json_text, window, end_id), "pieces")
    found = pieces.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(window + 1, np.int64)
    for r in found:
        counts[r["length"]] = r["count"]
    places = _places(plan(counts, window))

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(int(counts.sum()) // RANKED_TOGETHER + 1))
    dealt = pieces.withColumn("part", group)
    sizes = dealt.groupBy(F.col("length").alias("_length"), F.col("part").alias("_part")).count()
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = dealt.withColumn("within", within).join(before, (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            to = places[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, side="right") - 1]
            added = [pa.array(to[:, 2] + rank - to[:, 1]), pa.array(to[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("within")).alias("rank"))
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
