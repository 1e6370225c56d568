"""Similarity digests from improbable features.

Every window of 64 bytes has an entropy. Windows whose entropy is rare in
text rank first; a window is selected if it ranks best among its neighbours
often enough. Selected windows are hashed into a chain of Bloom filters, each
of which takes a fixed number of features, and two chains are compared by the
bits that their filters share beyond what chance explains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import run_starts, text_slices

#: Bytes of a feature, neighbours it is ranked among, and how often it must rank best.
FEATURE = 64
NEIGHBOURS = 64
TIMES_BEST = 16

#: Bits of a filter, bits that a feature sets, and features that a filter takes.
FILTER_BITS = 2_048
HASHES = 5
FEATURES = 160

#: Mean entropy of 64 bytes of prose, in bits. The further from it, the rarer; under the lowest one, bytes only repeat.
USUAL_ENTROPY = 3.9
LOWEST_ENTROPY = 0.6


def _entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of every window, from the change that each step of the window makes."""
    n = len(data)
    order = np.argsort(data, kind="stable")
    at = data[order].astype(np.int64) * (2 * n) + order
    stop = np.searchsorted(at, at + FEATURE)
    place = np.arange(n)
    ahead, behind = np.empty(n, np.int64), np.empty(n, np.int64)  # equal bytes in the window that starts or ends here
    ahead[order] = stop - place
    behind[order] = place - np.cumsum(np.bincount(stop, minlength=n))[:n] + 1
    counts = np.arange(FEATURE + 2)
    weight = counts * np.log2(np.maximum(counts, 1))
    step = np.diff(weight, prepend=0)
    change = np.where(data[:-FEATURE] == data[FEATURE:], 0, step[behind[FEATURE:]] - step[ahead[:-FEATURE]])
    first = weight[np.bincount(data[:FEATURE])].sum()
    return np.log2(FEATURE) - np.concatenate([[first], first + np.cumsum(change)]) / FEATURE


def features(data: np.ndarray) -> np.ndarray:
    """Where the selected windows of a text's bytes start."""
    entropy = _entropies(data)
    rarity = np.where(entropy < LOWEST_ENTROPY, 0, np.abs(entropy - USUAL_ENTROPY) * 10_000).astype(np.int64)
    n = len(rarity)
    best = ((1 << 20) - rarity << 32) + np.arange(n)
    step = 1
    while step < min(NEIGHBOURS, n):
        ahead = min(step, min(NEIGHBOURS, n) - step)
        best = np.minimum(best[: len(best) - ahead], best[ahead:])
        step += ahead
    bounds = run_starts(best)
    chosen = best[bounds[:-1]] & 0xFFFFFFFF
    return chosen[(np.diff(bounds) >= min(TIMES_BEST, len(best))) & (rarity[chosen] > 0)]


def digest(text: str) -> list[int]:
    """The chain of filters of a text, as numbers. A text under the size of a feature is one feature, an empty one has none."""
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8)
    starts = features(data).tolist() if len(data) >= FEATURE else []
    found = dict.fromkeys([raw[s : s + FEATURE] for s in starts] or [raw] * bool(raw))
    chain, held = [], FEATURES
    for feature in found:
        if held == FEATURES:
            chain.append(0)
            held = 0
        number = int.from_bytes(hashlib.blake2b(feature, digest_size=8).digest())
        for _ in range(HASHES):
            chain[-1] |= 1 << number % FILTER_BITS
            number //= FILTER_BITS
        held += 1
    return chain


def likeness(a: list[int], b: list[int]) -> float:
    """From 0 (no more shared bits than by chance) to 1; the mean over the shorter chain of each filter's best match."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = sorted((a, b), key=len)
    total = weights = 0.0
    for x in short:
        best = 0.0
        for y in long:
            nx, ny = x.bit_count(), y.bit_count()
            chance = nx * ny / FILTER_BITS
            best = max(best, ((x & y).bit_count() - chance) / max(min(nx, ny) - chance, 1))
        total += best * x.bit_count()
        weights += x.bit_count()
    return min(1.0, total / weights)


def as_text(chain: list[int]) -> str:
    return base64.b64encode(b"".join(f.to_bytes(FILTER_BITS // 8) for f in chain)).decode()


def from_text(fingerprint: str) -> list[int]:
    raw = base64.b64decode(fingerprint)
    return [int.from_bytes(raw[i : i + FILTER_BITS // 8]) for i in range(0, len(raw), FILTER_BITS // 8)]


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null or empty text has an empty fingerprint, equal texts have equal ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([as_text(digest(t)) for t in texts], pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint string")


EDITS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

#: Documents that one task reads in a row, as far as the number of such ranges stays within what the driver should hold.
IN_A_ROW = 1_000
RANGES = 10_000


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react when the end of each text is replaced.

    The last third of a text (in characters, rounded down) gives way to as
    many characters from the start of the next document by descending
    ``doc_id``; the last document is followed by the first. Returns both
    fingerprints and how like the original's is to the edited text's
    (``near_edited``) and to the next document's (``near_next``).

    A null text counts as empty, a null id comes last. Rows that share an id
    stand in the order of their texts' hashes. A single document follows itself.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = rows.count()
    if not n:
        return docs.sparkSession.createDataFrame([], EDITS)
    ranges = min(n // IN_A_ROW + 1, RANGES)
    # Ranges of ids, cut at approximate quantiles; each also gets the first document of the one after it.
    cuts = sorted(set(rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    after = F.lit(0)
    if cuts:
        edges = np.array(cuts)

        @F.udf("int", useArrow=True)
        def which(doc_id):
            return 0 if doc_id is None else int(np.searchsorted(edges, doc_id, side="left")) + 1

        after = which("doc_id")
    order = F.struct(F.col("doc_id"), F.xxhash64("text").alias("h"))
    ranged = rows.withColumn("part", after).withColumn("h", F.xxhash64("text"))
    firsts = {r["part"]: (r["top"]["doc_id"], r["top"]["h"]) for r in ranged.groupBy("part").agg(F.max(order).alias("top")).collect()}  # one row per range
    parts = sorted(firsts, reverse=True)
    follows = {parts[(i + 1) % len(parts)]: p for i, p in enumerate(parts)}
    spark = docs.sparkSession
    heads = spark.createDataFrame([(p, *firsts[p], follows[p]) for p in parts], "p int, id long, hash long, leads int")
    same = (F.col("part") == F.col("p")) & F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("h") == F.col("hash"))
    extra = ranged.join(F.broadcast(heads), same).dropDuplicates(["p"]).select("doc_id", "text", F.col("leads").alias("part"), "h", F.lit(1).alias("extra"))
    dealt = ranged.withColumn("extra", F.lit(0)).unionByName(extra).repartition("part")
    dealt = dealt.sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), F.desc("h")).select("part", "extra", "doc_id", "text")
    return dealt.mapInArrow(_compare_with_next, EDITS)


def _compare_with_next(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in EDITS.split(", ")]
    last = None
    for part, texts in text_slices(batches):
        out = []
        for number, doc_id, text in zip(part["part"].to_pylist(), part["doc_id"].to_pylist(), texts):
            own = digest(text)
            if last and last[0] == number:
                _, before, old, chain = last
                third = len(old) // 3
                edited = old[: len(old) - third] + text[:third]
                changed = digest(edited)
                out.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), as_text(chain), as_text(changed), likeness(chain, changed), likeness(chain, own)))
            last = (number, doc_id, text, own)
        if out:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
