"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority among the hashes of
its word shingles. Documents link when their fingerprints differ in few bits.

The join does not compare all fingerprints. Each is mapped to the numbers of
bits set in its 32 segments of two bits; the Manhattan distance between two
such points is never larger than the number of differing bits. The points lie
on a grid that is cut into blocks of coordinates: with ``d`` bits to differ at
most and ``d + 2`` blocks, two linked points share at least two blocks
exactly, so they meet in the grid cell of one pair of blocks. In a cell,
points are sorted by their total and compared while their totals are near
enough, then verified on the fingerprints themselves. The join is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import dealt_pairs, joined, stored, text_slices, whole_runs
from shelfsight.llm.components import connected_components

#: Words per shingle and the largest number of differing bits of a link.
SHINGLE_WORDS = 4
MAX_BITS = 4

#: Fingerprints of one grid cell that a single task compares with each other.
CELL_ROWS = 8_192

_WORDS = regex.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingles' XXH64 hashes (seed 42); 0 for a text without words."""
    words = _WORDS.findall(text.translate(_LOWER) if not text.isascii() else text.lower())
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(" ".join(words), 42)
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` (long) and ``bits``, the fingerprint as a signed long, of every row."""
    kept = ["doc_id", *keep]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(bits)], [*kept, "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in [*kept, "bits"]))


def grid_cells(bits: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """For each pair of blocks of coordinates, the grid cell of every fingerprint."""
    counts = np.stack([np.bitwise_count((bits >> np.uint64(s)) & np.uint64(3)) for s in range(0, 64, 2)], 1).astype(np.int64)
    blocks = [c @ 3 ** np.arange(c.shape[1]) for c in np.array_split(counts, max_bits + 2, axis=1)]
    for n, (i, j) in enumerate(combinations(range(len(blocks)), 2)):
        yield (np.int64(n) << 54) + blocks[i] * 3**16 + blocks[j]


def _links(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["cell", "pair"]):
            cell, pair = table["cell"].to_numpy(), table["pair"].to_numpy()
            bits = table["bits"].to_numpy().view(np.uint64)
            total = table["total"].to_numpy().astype(np.int64)
            labels, at = np.arange(len(bits)), np.arange(len(bits))
            for step in range(1, len(bits)):
                at = at[: np.searchsorted(at, len(bits) - step)]
                to = at + step
                near = (cell[at] == cell[to]) & (pair[at] == pair[to]) & (total[to] - total[at] <= max_bits)
                at = at[near]
                if not len(at):
                    break
                linked = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
                if len(linked):
                    labels = joined(labels, linked, linked + step)
            own = np.flatnonzero(labels != np.arange(len(bits)))
            signed = bits.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[own]), pa.array(signed[labels[own]])], ["a", "b"])

    return run


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``distinct.bits`` within ``max_bits`` differing bits.

    A cell yields a tree for each of its groups instead of all its pairs, so
    the result grows with the fingerprints and not with the square of a group.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            total = pa.array(np.bitwise_count(bits).astype(np.int8))
            for cells in grid_cells(bits, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(cells), batch["bits"], total], ["cell", "bits", "total"])

    cells = distinct.select("bits").mapInArrow(place, "cell long, bits long, total byte")
    dealt = dealt_pairs(cells, "cell", "bits", CELL_ROWS)
    ordered = dealt.select("cell", "pair", "total", "bits").repartition("cell", "pair").sortWithinPartitions("cell", "pair", "total")
    return ordered.mapInArrow(_links(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every document: ``doc_id``, ``bits`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` among all documents that a
    chain of links reaches. Words are runs of anything but ASCII white space,
    and only A-Z are lower-cased. A null or empty text has the fingerprint
    zero and links like any other. Rows that repeat an id get a row each; a
    null id is never a group's smallest unless the group has no other.
    """
    return _grouped(fingerprints(docs, shingle_words), max_bits).select("doc_id", "bits", "component_id")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Adds to rows with ``doc_id`` and ``bits`` their ``component``, a number of the group, and its ``component_id``."""
    prints = stored(prints, "fingerprints")
    first = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprints")
    near = connected_components(near_fingerprints(first, max_bits))
    groups = first.join(near, F.col("bits") == F.col("node"), "left").withColumn("component", F.coalesce("component", "bits"))
    ids = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    member = groups.select(F.col("bits").alias("_bits"), "component").join(ids, "component").select("_bits", "component", "component_id")
    return prints.join(member, F.col("bits") == F.col("_bits")).drop("_bits")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each group stays.

    It is the one with the smallest ``doc_id``, null being the largest, then
    the one with the smallest hash of its text, and any one of rows that
    repeat both.
    """
    key = F.xxhash64("text")
    grouped = _grouped(fingerprints(docs.select("doc_id", "text", key.alias("text_key")), shingle_words, ("text_key",)), max_bits)
    members = stored(grouped.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies")), "members")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = stored(members.groupBy(F.col("component").alias("_component")).agg(F.min(place).alias("first")), "members")
    again = members.join(first, F.col("component") == F.col("_component")).withColumn("stays", place.eqNullSafe(F.col("first")))
    again = again.where("not stays or copies > 1").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "stays")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), key.alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_key"))
    one = rows.join(again.where("stays"), same, "left_semi").dropDuplicates(["_id", "_text"])
    return rows.join(again, same, "left_anti").union(one).select("_row.*")
