"""Removal of every stretch of bytes that stands more than once in a corpus.

A string of ``LENGTH`` bytes that starts at two places is repeated, and all
bytes of all repeated strings go. The corpus is ordered by prefix-free parsing:

- A trigger is the place with the smallest rolling hash among the ``REACH``
  places that follow some start. All starts with one trigger make a phrase.
  Triggers depend on the bytes after the start alone, so equal strings have
  theirs at the same place, and strings are only compared around equal triggers.
- The parse is reduced to two digests for each phrase: its core, the bytes that
  all its strings share, and the whole stretch that they cover. A phrase whose
  core is unique holds no repeated string; one whose whole stretch returns
  holds nothing else. In between are the few at the edges of copied passages.
- These are ordered exactly, core by core: the dictionary of what leads up to
  triggers is sorted from the trigger backwards, the parse after triggers
  forwards, and the two orders together tell which strings have an equal neighbour.

Only digests of phrases are shuffled, one for some forty bytes of text, and the
bytes around those edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import run_starts, stored, text_slices, whole_runs

LENGTH = 200
#: Starts that a trigger is chosen from; phrases have this many strings at most.
REACH = 100
CORE = LENGTH - REACH + 1
#: Bytes that the rolling hash covers.
GRAM = 8

#: Phrases with one core that a task orders by itself. The strings of more common cores are grouped by digest.
MOST_IN_TASK = 50_000

SPANS = "array<struct<start:bigint,stop:bigint>>"
PHRASE = ["doc", "text_key", "start", "size", "trigger"]
Batches = Iterable[pa.RecordBatch]


def _phrases(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one, and of each phrase its text, first start, number of starts and trigger."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = ends - [len(t) for t in texts]
    none = np.empty(0, np.int64)
    if len(joined) < LENGTH:
        return joined, none, none, none, none
    grams = np.ndarray((len(joined) - GRAM + 1,), "<u8", joined, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64(0xFFFFFFFF)
    least, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while span < REACH:
        step = min(span, REACH - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    change = np.zeros(len(joined) + 1, np.int32)
    long = ends - starts >= LENGTH
    change[starts[long]] += 1
    np.add.at(change, ends[long] - LENGTH + 1, -1)
    inside = np.flatnonzero(np.cumsum(change)[: len(least)])
    triggers = (least[inside] & low).astype(np.int64)
    bounds = run_starts(triggers)
    first = inside[bounds[:-1]]
    return joined, np.searchsorted(ends, first, side="right"), first, np.diff(bounds), triggers[bounds[:-1]]


def _cores(joined: bytes, triggers: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(joined[t : t + CORE]) for t in triggers.tolist()), np.uint64, len(triggers)).view(np.int64)


def _core_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, texts in text_slices(batches):
        joined, _, _, _, triggers = _phrases([t.encode() for t in texts])
        cores, times = np.unique(_cores(joined, triggers), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cores), pa.array(times)], ["core", "times"])


def _parse(batches: Batches) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        encoded = [t.encode() for t in texts]
        joined, owner, first, size, triggers = _phrases(encoded)
        digest = xxhash.xxh3_64_intdigest
        stretches = zip(first.tolist(), (first + size - 1 + LENGTH).tolist())
        whole = np.fromiter((digest(joined[a:b]) for a, b in stretches), np.uint64, len(first)).view(np.int64)
        begins = np.cumsum([0, *map(len, encoded)])[owner] if len(owner) else first
        rows = [part[c].take(pa.array(owner)) for c in ("doc", "text_key")]
        numbers = [first - begins, size.astype(np.int32), (triggers - first).astype(np.int32), _cores(joined, triggers), whole]
        yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, numbers)], [*PHRASE, "core", "whole"])


def _stretches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each listed phrase cover."""
    for part, texts in text_slices(batches):
        phrases = part["phrases"]
        rows, values = phrases.flatten(), np.repeat(np.arange(part.num_rows), phrases.value_lengths().to_numpy())
        encoded = [t.encode() for t in texts]
        places = zip(values.tolist(), rows.field("start").to_pylist(), rows.field("size").to_pylist())
        found = pa.array([encoded[i][a : a + n - 1 + LENGTH] for i, a, n in places], pa.binary())
        keys = [part[c].take(pa.array(values)) for c in ("doc", "text_key")]
        columns = [*keys, *[rows.field(c) for c in ("start", "size", "trigger", "core")], found]
        yield pa.RecordBatch.from_arrays(columns, [*PHRASE, "core", "bytes"])


def _order(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each text, and how many bytes the texts of each rank share with the one before."""
    fixed = np.array(texts, f"S{width}")
    order = np.argsort(fixed, kind="stable")
    letters = fixed[order].view(np.uint8).reshape(len(texts), width)
    differ = letters[1:] != letters[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), width)
    rank = np.empty(len(texts), np.int64)
    rank[order] = np.arange(len(texts))
    return rank, np.append(0, shared)


def _repeated_starts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Starts whose string has an equal one, among phrases that come core by core."""
    for table in whole_runs(batches, ["core"]):
        size, trigger = (table[c].to_numpy().astype(np.int64) for c in ("size", "trigger"))
        texts = table["bytes"].to_pylist()
        before, shared_before = _order([b[:t][::-1] for b, t in zip(texts, trigger.tolist())], REACH)
        after, shared_after = _order([b[t:] for b, t in zip(texts, trigger.tolist())], LENGTH)
        rows, starts = [], []
        for lead in range(REACH):
            at = np.flatnonzero((trigger >= lead) & (trigger - lead < size))
            if len(at) < 2:
                continue
            left = np.cumsum(shared_before < lead)[before[at]]
            right = np.cumsum(shared_after < LENGTH - lead)[after[at]]
            _, which, times = np.unique(left * (len(texts) + 1) + right, return_inverse=True, return_counts=True)
            again = at[times[which] > 1]
            rows.append(again)
            starts.append(trigger[again] - lead)
        chosen = np.concatenate([np.empty(0, np.int64), *rows])
        keys = [table[c].combine_chunks().take(pa.array(chosen)) for c in ("doc", "text_key")]
        start = table["start"].to_numpy()[chosen] + np.concatenate([np.empty(0, np.int64), *starts])
        yield pa.RecordBatch.from_arrays([*keys, pa.array(start)], ["doc", "text_key", "start"])


def _by_digest(phrases: DataFrame) -> DataFrame:
    """The same for phrases with a very common core: their strings are counted by digest, in as many tasks as needed."""
    i = F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("i")
    strings = phrases.select("doc", "text_key", "start", "bytes", i)
    strings = strings.select("doc", "text_key", (F.col("start") + F.col("i")).alias("start"), F.md5(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH))).alias("string"))
    again = strings.groupBy("string").count().where("count > 1").drop("count")
    return strings.join(again, "string").drop("string")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.hash("text").alias("text_key"), "text")


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc"].eqNullSafe(b["doc"]) & (a["text_key"] == b["text_key"])


def repeated_spans(docs: DataFrame, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Bytes that repeated strings cover: ``doc``, ``text_key`` (a hash of the text) and overlapping ``spans``."""
    texts = _keyed(docs)
    counts = texts.select("text").mapInArrow(_core_counts, "core long, times long")
    cores = stored(counts.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1").select("core"), "repeated-cores")
    parse = texts.mapInArrow(_parse, "doc long, text_key int, start long, size int, trigger int, core long, whole long")
    parse = stored(parse.join(cores, "core"), "parse")

    place = F.struct(*PHRASE)
    wholes = stored(parse.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(place).alias("first")), "dictionary")
    covered = parse.join(wholes.where("times > 1").select("core", "whole"), ["core", "whole"])
    covered = covered.select("doc", "text_key", "start", (F.col("start") + F.col("size") - 1 + LENGTH).alias("stop"))

    # Of phrases with one core but different surroundings, one of each kind is compared.
    kinds = wholes.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = wholes.join(kinds, "core").select("first.*", "core", "kinds")
    listed = edges.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "size", "trigger", "core")).alias("phrases"))
    held = texts.join(listed, _same(texts, listed)).select(texts["doc"], texts["text_key"], "text", "phrases")
    edges = stored(held.mapInArrow(_stretches, "doc long, text_key int, start long, size int, trigger int, core long, bytes binary"), "edges")
    common = kinds.where(F.col("kinds") > most_in_task).select("core")
    few = edges.join(common, "core", "left_anti").repartition("core").sortWithinPartitions("core")
    few = few.mapInArrow(_repeated_starts, "doc long, text_key int, start long")
    starts = few.unionByName(_by_digest(edges.join(common, "core", "left_semi")))
    spans = covered.unionByName(starts.withColumn("stop", F.col("start") + LENGTH))
    return spans.groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _cut(names: list[str]) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def cut(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            kept, removed = [], []
            for text, spans in zip(texts, part["spans"].to_pylist()):
                data, runs, at = text.encode(), [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and start <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                    else:
                        runs.append({"start": start, "stop": stop})
                pieces = []
                for run in runs:
                    pieces.append(data[at : run["start"]])
                    at = run["stop"]
                kept.append(b"".join([*pieces, data[at:]]))
                removed.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(map(len, map(str.encode, texts)), pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], names)

    return cut


def remove_long_repeats(docs: DataFrame, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Every document without the bytes that strings of ``LENGTH`` bytes found elsewhere too cover.

    Needs the columns ``doc_id`` and ``text``; others are ignored. Returns one
    row per document: ``doc_id``, ``n_bytes`` of its text in UTF-8, ``removed``,
    the (start, stop) byte offsets of each stretch that goes, and ``kept``, the
    bytes left. A cut may fall inside a character, so these are not always text.

    All copies of a repeated string go, the first one too, and a text that
    repeats itself is cut as well. Strings never span two documents. A null text
    counts as empty; one shorter than ``LENGTH`` stays whole. Repeated rows are
    documents of their own, so each of them is a repeat of the other.
    """
    texts, spans = _keyed(docs.select("doc_id", "text")).withColumn("doc_id", F.col("doc")), repeated_spans(docs, most_in_task)
    found = texts.join(spans, _same(texts, spans), "left").select("doc_id", "text", "spans")
    names = ["doc_id", "n_bytes", "removed", "kept"]
    return found.mapInArrow(_cut(names), f"doc_id long, n_bytes long, removed {SPANS}, kept binary")
