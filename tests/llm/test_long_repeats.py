"""Removed bytes against brute force over every string of 200 bytes."""

import random
from collections import Counter

import pytest

from shelfsight.llm import long_repeats


def _brute_force(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = []
    for d in data:
        gone = set()
        for i in range(len(d) - 199):
            if times[d[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        spans = [(i, next(j for j in range(i, len(d) + 1) if j not in gone)) for i in sorted(gone) if i - 1 not in gone]
        found.append((len(d), spans, bytes(d[i] for i in range(len(d)) if i not in gone)))
    return found


def _made_up_texts():
    random.seed(4)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (30, 45, 60, 120, 300)]
    texts = []
    for _ in range(60):
        parts = [prose(random.randrange(60)) for _ in range(4)]
        for _ in range(random.randrange(4)):
            p = random.choice(passages)
            cut = random.randrange(len(p) // 3)
            parts.insert(random.randrange(4), p[cut : len(p) - random.randrange(len(p) // 3)])
        texts.append("".join(parts))
    base = prose(400)
    near = [base[:k] + "#" + base[k + 1 :] for k in range(150, 900, 50)]
    odd = [None, "", "short", "a" * 200, "b" * 201, "c" * 1000, "xyz" * 150, "\0" * 230, "\0" * 199, "日本" * 90, texts[3], texts[3]]
    return [*texts, *near, *odd]


@pytest.mark.parametrize("most_in_task", [long_repeats.MOST_IN_TASK, 2])
def test_removed_bytes_equal_brute_force(spark, most_in_task):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id int, text string, core string, spans string")
    rows = long_repeats.remove_long_repeats(docs, most_in_task).collect()
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    assert got == dict(enumerate(_brute_force(texts)))


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(spark):
    long = " ".join(str(i) for i in range(100))
    rows = [(1, long), (1, long), (None, long[:230] + "!"), (None, "x"), (2, "alone " + "".join(chr(300 + i) for i in range(300)))]
    found = long_repeats.remove_long_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id or 0, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found))
    assert got == sorted((i or 0, *f) for (i, _), f in zip(rows, _brute_force([t for _, t in rows])))


def test_an_empty_table(spark):
    assert long_repeats.remove_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
