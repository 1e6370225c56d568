"""The manifest against a plain recomputation of the tree, with odd rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfsight.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, part string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = [None if v is None else str(v) for v in row[:5]]
    return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(leaves):
    """The top digest and each leaf's path."""
    paths, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for n in run:
                for leaf in owners[n]:
                    paths[leaf].append(("".join(nodes[run[0] : n]), "".join(nodes[n + 1 : run[-1] + 1])))
        owners = [[leaf for n in run for leaf in owners[n]] for run in runs]
        nodes = [_hash(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


def _expected(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for p in order:
        parts[p].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[p] = _tree([_leaf(r) for r in parts[p]])
    root, above = _tree([trees[p][0] for p in order])
    return [
        (row[0], _leaf(row), trees[p][0], root, path + above[i])
        for i, p in enumerate(order)
        for row, path in zip(parts[p], trees[p][1])
    ]


def _made_up_rows(sizes, seed=3):
    random.seed(seed)
    rows = [(i, None, lang, i % 7 or None, f"Text {i} é", "clash", "clash") for i, lang in enumerate(n for n, k in sizes.items() for _ in range(k))]
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"en": 700, None: 9, "": 1, "zh": 8, "fr": 64, "de": 65}, {"en": 1}, {f"l{i}": 1 for i in range(10)}, {"en": 513, "é": 512, "z": 2}],
)
def test_every_path_equals_the_plain_tree(spark, sizes):
    rows = _made_up_rows(sizes)
    got = merkle.document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got) == sorted(_expected(rows))


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(i, "s", "en", 1, t, "clash", "clash") for i, t in [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "x"), (2, "")]]
    got = merkle.document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got), key=key) == sorted(_expected(rows), key=key)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = _made_up_rows({"en": 20, "fr": 3})
    docs = spark.createDataFrame(rows, SCHEMA)
    other = merkle.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.upper("text"))
    found = merkle.document_manifest(docs, keep=[F.col("doc_id"), other.alias("other")])
    found = found.select(
        (merkle.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).alias("whole"),
        (merkle.folded_root(F.col("other"), F.col("path")) == F.col("root")).alias("changed"),
        (merkle.path_digest(F.col("path")) == F.sha2(F.array_join(F.flatten(F.transform("path", lambda x: F.array(x["left"], x["right"]))), ""), 256)).alias("digest"),
    )
    assert {tuple(r) for r in found.collect()} == {(True, False, True)}


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
