"""Reading, writing and batching helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.sources.tables import table_path
from shelfsight.sources.workspace import new_run_dir

#: Texts that one step of a Python task holds at a time, in characters.
SLICE_CHARS = 4_000_000

#: Tasks that share the rows of a large group while it is dealt out.
SHARES = 64


_held: dict[Hashable, Any] = {}


def held(name: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, remembered by this Python process until another step has something to remember.

    Spark hands its Python processes on from stage to stage; without this, the
    words that each stage had looked up would stay in memory during all later ones.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared workspace and read again: computed once, and safe from lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(table: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the largest ``count``, at most ``most`` of them.

    Cuts between classes of nearly equal counts, so that neither a global sort
    nor the driver has to hold more than one number for each class.
    """
    rank = F.floor(F.log2(count) * 64)
    room, least = most, None
    for r in table.groupBy(rank.alias("rank")).count().orderBy(F.desc("rank")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["rank"]
    return table.where(F.lit(False) if least is None else rank >= least)


def slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``most`` bytes in ``column``, or a single row."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // most
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows of ``batches`` with their texts (null: empty), a bounded amount of text at a time."""
    for batch in batches:
        for part in slices(batch, column, most):
            yield part, [t or "" for t in part[column].to_pylist()]


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, as tables that never end inside a run of equal keys."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        same = np.ones(table.num_rows, bool)
        for k in keys:
            column = table[k].to_numpy()
            same &= column == column[-1]
        cut = table.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut == 0 and rest and any(rest[-1][k][-1] != table[k][0] for k in keys):
            yield pa.concat_tables(rest)
            rest = []
        if cut:
            yield pa.concat_tables([*rest, table.slice(0, cut)])
            rest = []
        rest.append(table.slice(cut))
    if rest:
        yield pa.concat_tables(rest)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values start in sorted columns, and the number of rows."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), n)


def dealt_pairs(df: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """Deal groups out so that any two rows of a group meet in one small subgroup.

    A group of up to ``most`` rows stays whole. A larger one is cut into parts
    by a hash of ``item``, and each pair of parts becomes a subgroup of its
    own, so that no task takes a large group alone. Adds the columns ``part``
    (of the row) and ``pair`` (the subgroup within the group).
    """
    large = df.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > most)
    parts = large.select("_key", F.ceil(F.col("count") / (most / 2)).cast("int").alias("_parts"))
    # Large groups are few next to their rows: each is joined from several tasks.
    parts = parts.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    n = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(item), n).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda x: F.least(x, F.col("part")) * n + F.greatest(x, F.col("part")))
    share = F.pmod(F.xxhash64(item, F.lit("share")), F.lit(SHARES))
    dealt = df.join(parts, (F.col(key) == F.col("_key")) & (share == F.col("_share")), "left").withColumn("part", part)
    return dealt.withColumn("pair", F.explode(pairs)).drop("_key", "_parts", "_share")


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest row index in its component) after linking rows ``a`` with rows ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels = up
