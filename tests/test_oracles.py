"""Every query with expected-result SQL agrees with DuckDB running that SQL on the same tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from shelfsight.plans import basket_jobs, retail_jobs
from shelfsight.plans.sql import oracle

TABLES = [
    "retail_train",
    "retail_eval",
    "departments",
    "aisles",
    "products",
    "basket_orders",
    "order_products_prior",
    "order_products_train",
]


def _job(name):
    for module in (retail_jobs, basket_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", sorted(oracle.all_sql()))
def test_query_matches_expected_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = _job(name)(spark, folder)
    cols = df.columns
    got = sorted([tuple(_norm(r[c]) for c in cols) for r in df.collect()], key=_key)
    res = con.execute(oracle.sql_text(name))
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = sorted([tuple(_norm(r[i]) for i in idx) for r in res.fetchall()], key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
