"""Words that repeat with a fixed period: runs such as a phrase said over and over.

A run is a stretch of words in which each word equals the one a period later,
at least two periods long and as long as possible. For each period ``p`` the
words at the multiples of ``p`` form a grid, and every run with that period
holds two neighbouring grid words, which are equal. Over all periods the grids
have about ``n * ln(n)`` words, and few neighbours are equal by chance.

How far a candidate reaches is read from a grammar of the words. Recompression
shortens them round by round: first each block of equal symbols becomes one
symbol, then each pair of a left and a right symbol. Which symbols are joined
depends on these alone, so equal stretches are joined alike wherever they
stand, and two places are compared on few, ever coarser levels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsight.llm.common import run_starts, text_slices

#: Shorter runs are ordinary language ("very, very good").
MIN_LENGTH = 12

#: Candidates that are extended at a time.
QUERIES = 1 << 16

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of symbols."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Grammar:
    """Rounds of joined symbols over a sequence whose last symbol is unique."""

    def __init__(self, letters: np.ndarray):
        symbols = _named(letters.astype(np.uint64), np.uint64(0))
        #: Of each round: symbols, the first of those that each symbol of the next round joins, and that symbol of each.
        self.rounds: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(symbols) > 1:
            if len(self.rounds) % 2 == 0:
                first = run_starts(symbols)
                times = np.diff(first).astype(np.uint64)
                joined = symbols[first[:-1]]
                joined = np.where(times > 1, _named(joined, times), joined)
            else:
                # Another bit each time, or two left symbols side by side would never be joined.
                right = (symbols >> np.uint64(len(self.rounds) // 2 % 64) & np.uint64(1)).astype(bool)
                pair = np.append(~right[:-1] & right[1:], False)
                first = np.flatnonzero(~np.append(False, pair[:-1]))
                second = symbols[np.minimum(first + 1, len(symbols) - 1)]
                joined = np.where(pair[first], _named(symbols[first], second), symbols[first])
                first = np.append(first, len(symbols))
            owner = np.repeat(np.arange(len(joined), dtype=np.int32), np.diff(first))
            self.rounds.append((symbols, first, owner))
            symbols = joined

    def _step(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray | int:
        """Equal symbols that can be passed at once: the rest of the shorter block, or one."""
        if level % 2:
            return 1
        _, first, owner = self.rounds[level]
        return np.minimum(first[owner[a] + 1] - a, first[owner[b] + 1] - b)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many letters from ``i`` on equal those from ``j`` on, where ``i < j``."""
        a, b = i.copy(), j.copy()
        reached, going = np.zeros(len(i), np.int32), np.arange(len(i))
        for level, (symbols, first, owner) in enumerate(self.rounds[:-1]):
            x, y = a[going], b[going]
            inside = (first[owner[x]] != x) | (first[owner[y]] != y)
            equal = symbols[x] == symbols[y]
            step = np.where(inside & equal, self._step(level, x, y), 0)
            x, y = x + step, y + step
            above = self.rounds[level + 1][0]
            ox, oy = owner[x], owner[y]
            up = (equal | ~inside) & (first[ox] == x) & (first[oy] == y) & (above[ox] == above[oy])
            a[going], b[going] = np.where(up, ox, x), np.where(up, oy, y)
            going = going[up]
            reached[going] = level + 1
            if not len(going):
                break
        for level in range(int(reached.max(initial=0)), -1, -1):
            symbols = self.rounds[level][0]
            here = np.flatnonzero(reached >= level)
            at = here
            while len(at := at[symbols[a[at]] == symbols[b[at]]]):
                step = self._step(level, a[at], b[at])
                a[at] += step
                b[at] += step
            if level:
                first = self.rounds[level - 1][1]
                a[here], b[here] = first[a[here]], first[b[here]]
        return a - i


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, longest first, each followed by a symbol of its own, with their starts and sizes."""
    ends = -1 - np.arange(len(texts) + 1)
    letters = np.concatenate([ends[-1:], *[part for i, t in enumerate(texts) for part in (t, ends[i : i + 1])]])
    sizes = np.array([len(t) for t in texts])
    return letters, 1 + np.cumsum(sizes + 1) - (sizes + 1), sizes


def _candidates(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Grid places, with their period, whose letter and surroundings return a period later."""
    last = len(letters) - 1
    for p in range(1, int(sizes[0]) // 2 + 1):
        texts = np.searchsorted(-sizes, -max(MIN_LENGTH, 2 * p), side="right")
        if not texts:
            return
        grid = letters[: starts[texts - 1] + sizes[texts - 1] : p]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * p
        # At least a period of letters around the place returns, so the letter half a period before or after it does too.
        for far in {1, (p - 1) // 2}:
            if len(at):
                after = letters[np.minimum(at + far, last)] == letters[np.minimum(at + far + p, last)]
                at = at[after | (letters[at - far] == letters[at - far + p])]
        if len(at):
            yield at, p


def _extended(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period."""
    forward, backward = Grammar(letters), Grammar(letters[::-1])
    last, found, waiting, places = len(letters) - 1, [], [], 0
    # The period and the end of a run found around each letter: under multiples of the period it would only return.
    period_at, end_at = np.ones(len(letters), np.int64), np.zeros(len(letters), np.int64)

    def extend() -> None:
        if not waiting:
            return
        at = np.concatenate([a for a, _ in waiting])
        period = np.concatenate([np.full(len(a), p) for a, p in waiting])
        waiting.clear()
        for k in range(0, len(at), QUERIES):
            i, p = at[k : k + QUERIES], period[k : k + QUERIES]
            start = i + 1 - backward.common(last - i - p, last - i)
            length = i + p + forward.common(i, i + p) - start
            kept = length >= np.maximum(MIN_LENGTH, 2 * p)
            runs = np.unique(np.stack([start, length, p], 1)[kept], axis=0)
            for start, length, p in runs[runs[:, 1] >= 4 * runs[:, 2]].tolist():
                if start + length > end_at[start]:
                    period_at[start : start + length], end_at[start : start + length] = p, start + length
            found.append(runs)

    for at, p in _candidates(letters, starts, sizes):
        at = at[(at + p >= end_at[at]) | (p % period_at[at] != 0)]
        if len(at):
            waiting.append((at, p))
            places += len(at)
        if places >= QUERIES or p == 1:
            extend()
            places = 0
    extend()
    runs = np.unique(np.concatenate([np.empty((0, 3), np.int64), *found]), axis=0)
    # A run returns under the multiples of its period; the smallest comes first.
    runs = runs[run_starts(runs[:, 0], runs[:, 1])[:-1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Of each sequence of word numbers its runs as rows of start, length and smallest period."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= MIN_LENGTH), key=lambda i: -len(texts[i]))
    for step in ("search", "extend"):
        if not order:
            return found
        letters, starts, sizes = _joined([texts[i] for i in order])
        if step == "search":
            hit = np.zeros(len(order), bool)
            for at, _ in _candidates(letters, starts, sizes):
                hit[np.searchsorted(starts, at, side="right") - 1] = True
            order = [i for i, h in zip(order, hit) if h]
    runs = _extended(letters, starts, sizes)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    for a, b in zip(bounds := run_starts(owner), bounds[1:]):
        k = owner[a]
        found[order[k]] = runs[a:b] - [starts[k], 0, 0]
    return found


def _once(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that repeat the first period of a run."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        # Bytes are split at ASCII white space alone.
        words = [t.encode().split() for t in texts]
        number = defaultdict(count().__next__)
        runs = runs_of([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words])
        columns = np.concatenate(runs).T if runs else np.empty((3, 0), np.int64)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        left = pa.array([b" ".join(_once(w, r)) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(offsets, rows), left], ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut to its first period.

    Needs the columns ``doc_id`` and ``text``; others are ignored. Returns one
    row per document: ``doc_id``, ``runs`` (``start``, counted in words from 0,
    ``length`` and smallest ``period``, in words, by start and then period) and
    ``text``, the words left, with one space between them. Words are what stands
    between ASCII white space, compared exactly; a run has ``MIN_LENGTH`` words
    or more and at least two periods.

    A null or empty text has no runs and an empty text. Repeated rows and
    shared or missing ids get a row each. Tasks hold a few million characters or
    one text at a time; the grammar takes about 200 bytes for each word of the
    texts that repeat.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_search, f"doc_id {kind}, runs {RUNS}, text string")
