"""Tokenising long texts by way of the chunks between their spaces.

A byte-pair tokenizer's split pattern never joins a space to what stands
before it, so a text can be cut in front of a space and its parts tokenised
alone. Words repeat, so each distinct chunk is worked on once per task and
looked up from then on, which is many times faster than a pass of the
tokenizer over the text and gives the same result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Any

from tokenizers import Tokenizer

#: A run of three white-space characters around a space, or two at the end, belongs together.
_LONG_RUN = re.compile(r"\s (?:\s|\Z)")
_BREAK = re.compile(r"(?<=\S)(?= )")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def tokenizer(json_text: str) -> Tokenizer:
    """The library's tokenizer without truncation and padding, on one thread: Spark's tasks fill the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_str(json_text)
    made.no_truncation()
    made.no_padding()
    return made


def chunks(text: str) -> list[str]:
    """Parts that tokenise alone; each but the first stands for itself with a space before it."""
    if _LONG_RUN.search(text):
        first, *rest = _BREAK.split(text)
        return [first, *(part[1:] for part in rest)]
    return text.split(" ")


def plain_chunks(text: str) -> list[str]:
    """As ``chunks``, for tokenizers that drop white space: lines are parted too, and runs of spaces don't matter."""
    return text.replace("\n", " ").split(" ")


def byte_symbols() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary: printable Latin-1 as itself, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Splitter:
    """Pre-tokens of a text under a byte-level tokenizer file, in the vocabulary's symbols.

    Strings of special tokens come out whole. A word of Latin letters is a
    pre-token of its own if white space, a digit or ASCII punctuation follows,
    so the library is only asked for the other parts, most of which repeat.
    """

    WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)(?=[\0-@\[-`{-\x7f]|\Z)")

    #: Short strings after words whose pre-tokens are remembered.
    MOST_RESTS = 100_000

    def __init__(self, json_text: str):
        self.tok = tokenizer(json_text)
        self.added = {t.content: i for i, t in self.tok.get_added_tokens_decoder().items()}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.symbols = {b: s for s, b in byte_symbols().items()}
        self.before = {space: self._library(space + "Qz")[0][:-2] for space in ("", " ")}
        self.lower = self._library("Qz") == ["qz"]
        self.drops_space = not self._library(" \n ")
        self.rests: dict[str, list[str]] = {"": []}

    def _library(self, text: str) -> list[str]:
        out: list[str] = []
        for part in self.apart.split(text) if self.apart else [text]:
            if part in self.added:
                out.append(part)
            elif part:
                plain = self.tok.normalizer.normalize_str(part) if self.tok.normalizer else part
                out += [p for p, _ in self.tok.pre_tokenizer.pre_tokenize_str(plain)]
        return out

    def __call__(self, text: str) -> list[str]:
        found = self.WORD.match(text)
        if not found:
            return self._library(text)
        space, word = found.groups()
        word = word.lower() if self.lower else word
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.symbols)
        rest = text[found.end() :]
        if (more := self.rests.get(rest)) is None:
            more = self._library(rest)
            if len(rest) < 8 and len(self.rests) < self.MOST_RESTS:
                self.rests[rest] = more
        return [self.before[space] + word, *more]


class ChunkMemo:
    """Results of ``work`` for whole texts, put together from those of their chunks.

    ``work`` takes a list of strings and gives a result for each. About
    ``most`` results are held, in an older and a newer half; what is used again
    moves to the newer one, and when that is full the older one is dropped.
    """

    def __init__(self, work: Callable[[list[str]], list[Any]], most: int = 300_000, cut: Callable[[str], list[str]] = chunks):
        self.work, self.most, self.cut = work, most, cut
        self.new: dict[str, Any] = {}
        self.old: dict[str, Any] = {}

    def of(self, texts: list[str]) -> Iterator[list[Any]]:
        """For each text the results of its chunks, in order."""
        if len(self.new) > self.most // 2:
            self.old, self.new = self.new, {}
        parts = [self.cut(t) for t in texts]
        first = self.work([p.pop(0) for p in parts])
        missing = set(chain.from_iterable(parts)).difference(self.new)
        again = missing.intersection(self.old)
        self.new.update(zip(again, map(self.old.__getitem__, again)))
        unknown = list(missing - again)
        self.new.update(zip(unknown, self.work([f" {c}" for c in unknown])))
        for head, rest in zip(first, parts):
            yield [head, *map(self.new.__getitem__, rest)]
