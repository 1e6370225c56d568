"""Counting, encoding and packing against the tokenizers library."""

import gc
import random
import weakref
import zlib

import numpy as np
import pytest

from shelfsight.llm import bpe_codec, language_id, packing, token_counts
from shelfsight.llm.text_chunks import tokenizer, tokenizer_json

PARTS = ["a", "the", "Don't", "'s", " ", "  ", "\n", "\t", " ", "　", "é", "漢字", "12", "!?", "<|endoftext|>", "\x1c", "\x85", "\r\n", "😀", "é", "½", "Straße"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [None, "", "x" * 5_000, "same text", "same text"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, token string, n_tokens int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(docs, texts, name):
    spec = tokenizer_json(name)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, spec, head=20).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer(spec).encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_repeated_rows_are_counted_one_by_one(spark):
    spec = tokenizer_json("byte_bpe_50k.json")
    rows = [(1, "some text here"), (1, "some text here"), (1, "another"), (None, ""), (None, None), (2, "xyzzy"), (2, "xyzzy"), (2, "xyzzy")]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), spec, head=2).collect()
    want = [(i or 0, len(t or ""), len(tokenizer(spec).encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == sorted(want)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    spec = tokenizer_json("byte_bpe_50k.json")
    for r in bpe_codec.decode(bpe_codec.encode(docs, spec), spec).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == tokenizer(spec).encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_broken_bytes_decode_as_in_the_library():
    spec = tokenizer_json("byte_bpe_50k.json")
    codec = bpe_codec.codec(spec)
    ids = np.frombuffer(next(codec.encode(["漢字 😀"])), "<u4")[:-1]
    assert codec.decode(ids.tobytes()) == tokenizer(spec).decode(ids.tolist(), skip_special_tokens=False)


def test_packing_holds_every_token_once_with_little_padding(docs, texts):
    spec, window = tokenizer_json("word_bpe_49k.json"), 64
    rows = packing.pack(docs, spec, window).collect()
    ids = {i: [*tokenizer(spec).encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    at = dict.fromkeys(ids, 0)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.start, len(piece), zlib.crc32(piece.tobytes()), len(ids[r.doc_id])) == (at[r.doc_id], r.length, r.ids_crc32, r.doc_tokens)
        at[r.doc_id] += r.length
    assert at == {i: len(x) for i, x in ids.items()}
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= window
    assert len(end) <= 1.03 * sum(end.values()) / window + 1


def test_empty_tables(spark, docs):
    none, spec = docs.limit(0), tokenizer_json("word_bpe_49k.json")
    assert token_counts.count_tokens(none, spec).count() == packing.pack(none, spec).count() == 0


def test_a_step_frees_what_the_one_before_it_remembered():
    known = packing.known_ids(tokenizer_json("word_bpe_49k.json"))
    assert packing.known_ids(tokenizer_json("word_bpe_49k.json")) is known
    known = weakref.ref(known)
    language_id.text_vectors(["some text"])
    gc.collect()
    assert known() is None
