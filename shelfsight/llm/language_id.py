"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters binds
its letters' vectors into one: each is permuted by its place in the run and
they are multiplied component by component. A text's vector bundles (adds)
those of all its runs, a language's prototype bundles normalised texts, and a
text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import held, text_slices

DIMENSIONS = 512

#: Labelled documents a prototype is learned from, at most about this many for each language.
TEXTS_PER_LANGUAGE = 4_000

#: What a text without letters gets.
UNDETERMINED = "und"

_OTHERS = re.compile(r"[\W\d_]+")

#: Numbers such as a half or a circled one count as word characters, but are no letters.
_NUMBERS = re.compile("[" + "".join(c for c in map(chr, range(0x80, 0x10000)) if c.isalnum() and not c.isalpha()) + "]+")
_HIGH_PLANES = re.compile("[\U00010000-\U0010ffff]")


def _letters(text: str) -> str:
    """The lower-case words of a text, reduced to letters."""
    if not text.isascii():
        text = _NUMBERS.sub(" ", text)
        if _HIGH_PLANES.search(text):
            text = "".join(c if c.isalpha() or not c.isalnum() else " " for c in text)
    return _OTHERS.sub(" ", text.lower()).strip()


def letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([letter, DIMENSIONS]).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def _distinct(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and the index of each value among them; all are below ``most``."""
    if most > 1 << 22:
        return np.unique(values, return_inverse=True)
    there = np.zeros(most, bool)
    there[values] = True
    found = np.flatnonzero(there)
    index = np.empty(most, np.int32)
    index[found] = np.arange(len(found), dtype=np.int32)
    return found, index[values]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The bundled vector of each text, normalised; zero for a text without letters. Words count with a space on either side."""
    plain = [_letters(t) for t in texts]
    codes = np.frombuffer("".join(f" {p} " for p in plain).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *(len(p) + 2 for p in plain)])
    letters, index = _distinct(codes, 0x110000)
    n, index = len(letters), index.astype(np.int64)
    runs = (index[:-2] * n + index[1:-1]) * n + index[2:]
    kinds, runs = _distinct(runs, n**3)
    vector = held("letter vectors", lambda: lru_cache(maxsize=100_000)(letter_vector))
    base = np.stack([vector(int(c)) for c in letters])
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(kinds), 8_192):  # bounded memory, however many kinds of runs there are
        some = kinds[at : at + 8_192]
        bound = np.roll(base, 2, 1)[some // (n * n)] * np.roll(base, 1, 1)[some // n % n] * base[some % n]
        counts = np.zeros((len(texts), len(some)), np.float32)
        for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = runs[a : b - 2] - at
            if plain[row]:
                counts[row] = np.bincount(own[(own >= 0) & (own < len(some))], minlength=len(some))
        out += counts @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for part, texts in text_slices(batches):
        for at in range(0, len(texts), 256):
            yield part.slice(at, 256), text_vectors(texts[at : at + 256])


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A prototype for each value of ``lang`` in ``labelled`` (columns ``doc_id``, ``text``, ``lang``).

    Learns from a sample that a hash of the id draws, about
    ``texts_per_language`` texts for each language or all if there are fewer.
    Rows without a language or a text are left out.
    """
    rows = labelled.where("lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, texts_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return {}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part, vectors in _vectors(batches):
            lang = np.array(part["lang"].to_pylist(), object)
            for name in set(lang):
                sums[name] = sums.get(name, 0) + vectors[lang == name].sum(0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total.astype(np.float64))], ["lang", "i", "x"])

    found = sample.mapInArrow(bundle, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    prototypes: dict[str, np.ndarray] = {}
    for r in found.collect():  # one vector for each language
        prototypes.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["i"]] = r["x"]
    return {name: v / (np.linalg.norm(v) or 1) for name, v in sorted(prototypes.items())}


def predicted(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column, see ``predict``."""
    names = np.array([*prototypes, UNDETERMINED], object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def best(column: pa.Array) -> pa.Array:
        langs, scores = [np.zeros(0, object)], [np.zeros(0)]
        for _, vectors in _vectors([pa.RecordBatch.from_arrays([column], ["text"])]):
            near = vectors @ matrix.T
            near[:, -1] = -2
            found = np.where(vectors.any(1), near.argmax(1), len(names) - 1)
            langs.append(names[found])
            scores.append(np.clip(near[np.arange(len(found)), found], 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return best(text)


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 if negative) of every row, repeated or not.

    A text that is null or has no letter, and any text if there is no
    prototype, gets ``und`` with a score of 0. Equal cosines give the language
    that sorts first.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), predicted(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "found.*")


def keep_determined(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in one of the languages.

    A text goes if it is null or has no letter, whatever its length. Without
    any prototype, nothing can be told and every row stays.
    """
    if not prototypes:
        return docs
    rows = docs.select(F.struct("*").alias("_row"), predicted(F.col("text"), prototypes).alias("_found"))
    return rows.where(F.col("_found.lang_pred") != UNDETERMINED).select("_row.*")
