"""Removal of lines and parts of lines that repeat across a corpus.

A passage is often copied into the middle of other text, so lines are cut
into sentences, and long sentences after words that their own hash chooses,
which are the same words wherever the passage stands. Every piece is normalised (lower case, white space as
single spaces) and reduced to a 128-bit digest. Digests are grouped over the
whole corpus; the earliest piece of each group stays, by document id and
then by position, and all later ones go. What was removed is reported with its
offsets in the original text.

Short pieces repeat by chance. They are told apart by their neighbours: a short
sentence in its line, a short line among the short lines around it and a part
of a sentence in its sentence go only where they repeat together with the words
around them, and then all of these go. In scripts without spaces, two characters count as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from shelfsight.llm.common import held, run_starts, text_slices

#: Fewer words (headings, greetings, stock phrases) repeat by chance. Parts of sentences must repeat with twice as many.
#: With 8 words a third of the documents without a passage of 50 shared words lost text, with 24 one in twenty does.
MIN_WORDS = 24

#: Characters that a task works on at a time.
SLICE_CHARS = 1_000_000

#: One word in so many ends a part of a long sentence.
PART_WORDS = 8

#: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=\S)|(?<=[。！？])(?=\S)")
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(r"\S+\s*")
_WORD_OR_CHARACTER = re.compile(rf"(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")

UNITS = "doc_id long, text_key long, start int, stop int, high long, low long, again boolean"
SPAN = StructType().add("start", IntegerType()).add("stop", IntegerType())


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _ends_part(word: str) -> bool:
    return xxhash.xxh3_64_intdigest(word) % PART_WORDS == 0


def _words(text: str) -> tuple[list[str], int]:
    """The words of a text, in scripts without spaces its characters, and its length in words."""
    if text.isascii() or not (characters := len(_CHARACTER.findall(text))):
        found = text.lower().split()
        return found, len(found)
    found = [w.strip().lower() for w in _WORD_OR_CHARACTER.findall(text)]
    return found, len(found) - characters // 2


def _passages(split: list[list[str]], lengths: list[int], least: int) -> Iterator[tuple[int, int, str]]:
    """First piece, last piece and wording of each passage of ``least`` words or more.

    One ends with each piece; near the start, where too few words come before, it goes on behind the piece.
    Where wording follows itself, only what the time before does not cover belongs to the next time.
    """
    texts = [" ".join(part) for part in split]
    covered: dict[str, int] = {}
    before = None
    for i, n in enumerate(lengths):
        first = last = i
        while n < least and first > 0:
            first -= 1
            n += lengths[first]
        while n < least and last + 1 < len(split):
            last += 1
            n += lengths[last]
        if (first, last) == before:
            continue
        before = first, last
        wording = texts[i] if first == last else " ".join(filter(None, texts[first : last + 1]))
        first = max(first, covered.get(wording, 0))
        covered[wording] = last + 1
        if first <= last:
            yield first, last, wording


def _parts(sentence: str, words: list[str], least: int) -> Iterator[tuple[int, int, str]]:
    """Start, stop and identity of the parts of a long sentence.

    Wording that comes again within the sentence is its own, so each time has an identity of its own.
    """
    ends_part = held("ends of parts", lambda: lru_cache(maxsize=1 << 18)(_ends_part))
    # Stretches of one word over and over hold no other place to cut.
    cuts = [i for i, (v, w) in enumerate(zip(words, words[1:]), 1) if v == w or ends_part(v)]
    if not cuts:
        yield 0, len(sentence), " ".join(words)
        return
    ends = [m.end() for m in _WORD.finditer(sentence)]
    if len(ends) != len(words):
        ends = [m.end() for m in _WORD_OR_CHARACTER.finditer(sentence)]
    bounds = [0, *(ends[i - 1] for i in cuts), len(sentence)]
    split = [words[a:b] for a, b in zip([0, *cuts], [*cuts, len(words)])]
    lengths = [len(w) if sentence.isascii() else _words(sentence[a:b])[1] for w, a, b in zip(split, bounds, bounds[1:])]
    times: dict[str, int] = {}
    for first, last, wording in _passages(split, lengths, least):
        times[wording] = n = times.get(wording, 0) + 1
        yield bounds[first], bounds[last + 1], wording if n == 1 else f"{wording}\n\n{n}"


def pieces(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, str]]:
    """Start, stop and identity of each passage: sentences, parts of a long sentence, or short lines, of ``min_words`` words or more together."""
    at, short = 0, []
    for line in text.split("\n"):
        bounds = [0, *(m.end() for m in _SENTENCE_END.finditer(line)), len(line)]
        split, lengths = zip(*(_words(line[a:b]) for a, b in zip(bounds, bounds[1:])))
        if sum(lengths) < min_words:
            if any(lengths):
                short.append((at, at + len(line), [w for words in split for w in words], sum(lengths)))
        else:
            yield from _short_lines(short, min_words)
            short = []
            for first, last, wording in _passages(split, lengths, min_words):
                a, b = bounds[first], bounds[last + 1]
                if first < last or lengths[last] < 2 * min_words:
                    yield at + a, at + b, wording
                else:
                    for start, stop, part in _parts(line[a:b], split[last], 2 * min_words):
                        yield at + a + start, at + a + stop, part
        at += len(line) + 1
    yield from _short_lines(short, min_words)


def _short_lines(lines: list[tuple[int, int, list[str], int]], min_words: int) -> Iterator[tuple[int, int, str]]:
    if sum(n for *_, n in lines) >= min_words:
        starts, stops, split, lengths = zip(*lines)
        for first, last, wording in _passages(split, lengths, min_words):
            yield starts[first], stops[last], wording


def _units(min_words: int):
    """The pieces of all texts; of a slice's equal ones, all but the earliest come with ``again`` and a digest of no other piece."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "start", "stop", "high", "low", "again"]
        for part, texts in text_slices(batches, most=SLICE_CHARS):
            rows, starts, stops, digests = [], [], [], []
            for row, text in enumerate(texts):
                for start, stop, known_by in pieces(text, min_words):
                    rows.append(row)
                    starts.append(start)
                    stops.append(stop)
                    digests.append(xxhash.xxh3_128_digest(known_by))
            at, start = np.array(rows, np.int64), np.array(starts, np.int32)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            named, ids = pc.is_valid(part["doc_id"]).to_numpy(False)[at], pc.fill_null(part["doc_id"], 0).to_numpy()[at]
            keys = part["text_key"].to_numpy()[at]
            order = np.lexsort((start, keys, ids, named, low, high))
            bounds = run_starts(high[order], low[order])
            first = np.repeat(order[bounds[:-1]], np.diff(bounds))
            place = np.stack([named, ids, keys, start])
            again = np.zeros(len(at), bool)
            again[order] = (place[:, order] != place[:, first]).any(0)
            high, low = np.where(again, xxhash.xxh3_64_intdigest(b"".join(digests)) >> 1, high), np.where(again, np.arange(len(at)), low)
            columns = [pa.array(c) for c in (keys, start, np.array(stops, np.int32), high, low, again)]
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(at)), *columns], names)

    return lines


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every piece to remove: ``doc_id``, ``text_key`` (hash of its text), ``start`` and ``stop`` in characters.

    Texts are cut once. Equal pieces of one slice of documents are told apart
    before the shuffle, so of a piece that very many documents hold, each
    slice sends one along.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"), "text")
    units = keyed.where("text is not null").mapInArrow(_units(min_words), UNITS)
    equal = Window.partitionBy("high", "low").orderBy("doc_id", "text_key", "start")
    return units.withColumn("rank", F.rank().over(equal)).where("again or rank > 1").select("doc_id", "text_key", "start", "stop")


def _without(text: str, spans: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without ``spans``, and these with neighbours joined; a line that goes whole takes its end with it."""
    removed: list[tuple[int, int]] = []
    for start, stop in ((s["start"], s["stop"]) for s in spans):
        if removed and removed[-1][1] >= start:
            start, stop = removed[-1][0], max(removed.pop()[1], stop)
        removed.append((start, stop))
    kept, at = [], 0
    for start, stop in removed:
        kept.append(text[at:start])
        whole = text[start - 1 : start] in ("", "\n") and text[stop : stop + 1] in ("", "\n")
        at = stop + whole
    kept.append(text[at:])
    out = "".join(kept)
    return (out[:-1] if at > len(text) and out.endswith("\n") else out), removed


@F.arrow_udf(StructType().add("text", StringType()).add("removed", ArrayType(SPAN)))
def _left(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, a bounded amount of text at a time."""
    kind = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
    parts = [pa.array([], kind)]
    for part, found in text_slices([pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])], most=SLICE_CHARS):
        rows = [_without(t, s or []) for t, s in zip(found, part["spans"].to_pylist())]
        parts.append(pa.array([{"text": t, "removed": [{"start": a, "stop": b} for a, b in gone]} for t, gone in rows], kind))
    return pa.concat_arrays(parts)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated lines and sentences taken out of ``text``.

    Needs the columns ``doc_id`` and ``text``; all other columns pass through
    untouched. Adds ``removed``, an array of the (start, stop) character
    offsets that each removed stretch had in the original text, empty where the
    text is unchanged. Lines of fewer than ``min_words`` words stay unless they
    repeat together with the short lines around them.

    A null text stays null and an empty one empty. A document made of
    repeats only keeps its row, with an empty text. A null ``doc_id`` ranks
    before all others. Rows that repeat both id and text are one document and
    get one result each, the same.
    """
    spans = repeated_lines(docs, min_words).groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    spans = spans.agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").cast("long").eqNullSafe(F.col("_doc")) & (_text_key(F.col("_row.text")) == F.col("_key"))
    found = rows.join(spans, same, "left")
    found = found.withColumn("_left", _left("_row.text", "_spans"))
    text = F.when(F.col("_spans").isNull(), F.col("_row.text")).otherwise(F.col("_left.text"))
    columns = [text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c != "removed"]
    return found.select(*columns, F.col("_left.removed").alias("removed"))
