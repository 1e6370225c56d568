"""Runs against brute force over all starts and periods, with odd rows."""

import random

import numpy as np

from shelfsight.llm import periodic_runs


def _brute_force(words):
    best = {}
    n = len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(12, 2 * p):
                best.setdefault((i, length), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in best.items())


def _collapsed(words, runs):
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _made_up_texts():
    random.seed(11)
    texts = []
    for k in range(300):
        words = [random.choice("ab" if k % 3 else "abcdefgh") for _ in range(random.randrange(0, 90))]
        for _ in range(random.randrange(3)):
            phrase = [random.choice("abcdefgh") for _ in range(random.randrange(1, 20))]
            at = random.randrange(len(words) + 1)
            words[at:at] = (phrase * random.randrange(2, 9))[: random.randrange(12, 90)]
        texts.append(words)
    return texts


def test_runs_equal_brute_force():
    texts = [*_made_up_texts(), ["x"] * 400, ["x", "y"] * 300, list("abcdefghijkl") * 2, ["x"] * 11, []]
    number = {}
    found = periodic_runs.runs_of([np.array([number.setdefault(w, len(number)) for w in t], np.int64) for t in texts])
    for words, runs in zip(texts, found):
        assert [tuple(r) for r in runs.tolist()] == _brute_force(words)


def test_common_stretches_equal_plain_comparison():
    rng = np.random.default_rng(2)
    for letters in (2, 3, 50):
        sequence = np.append(np.tile(rng.integers(0, letters, 97), 7), -1)
        sequence[rng.integers(0, 600, 9)] = letters
        i = rng.integers(0, 600, 3000)
        j = i + rng.integers(1, 79, 3000)
        want = [next(k for k in range(len(sequence)) if sequence[a + k] != sequence[b + k]) for a, b in zip(i, j)]
        assert periodic_runs.Grammar(sequence).common(i, j).tolist() == want


def test_documents_with_odd_texts(spark):
    texts = [None, "", " \n", "no repeats here", "one two " * 8, "say\tit again\n" * 5 + "done", "\x1c " * 13, "very " * 200_000]
    rows = [(i // 2, t, "clash", "clash") for i, t in enumerate([*texts, texts[5]])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, period string")
    got = sorted((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in periodic_runs.periodic_runs(docs).collect())
    want = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, len(words), 1)] if len(words) > 1000 else _brute_force(words)
        want.append((doc_id, _collapsed(words, runs), runs))
    assert got == sorted(want)


def test_an_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
