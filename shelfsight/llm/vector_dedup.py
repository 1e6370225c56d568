"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of concatenated random hyperplane signs
and orders all vectors by it, so that similar vectors tend to stand close.
Vectors are compared by cosine within windows of fixed size along that order,
and the verified pairs of all passes are united. The number of passes follows
from the number of vectors and the wanted recall. Where many vectors point
almost the same way, a window spans only a few of them and close pairs meet
less often: such vectors are told by the signs that their windows have in
common, and take further passes of their own. Links between members of one
component are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import dealt_pairs, joined, run_starts, stored, whole_runs
from shelfsight.llm.components import connected_components

MIN_COSINE = 0.95

#: Vectors of one window, and the share of pairs at exactly ``MIN_COSINE`` that the passes meet on average.
WINDOW = 2_048
RECALL = 0.9999

#: Vectors that passes so far give a smaller share of their pairs than this go on to further ones.
LEAST_RECALL = 0.999


def _share_met(signs, min_cosine: float):
    """How often two vectors at ``min_cosine`` share a window whose vectors agree in ``signs`` leading signs.

    Vectors at an angle share each sign with probability ``1 - angle / pi``.
    Half as much again is lost where windows meet.
    """
    return (1 - math.acos(min_cosine) / math.pi) ** signs / 1.5


def passes_for(vectors: int, min_cosine: float = MIN_COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair at ``min_cosine`` has shared a window with probability ``recall``.

    Holds for evenly spread vectors, where a window spans those that share
    about ``log2(vectors / window)`` leading signs.
    """
    signs = max(0.0, math.log2(max(vectors, 1) / window)) + 1
    return math.ceil(math.log(1 - recall) / math.log(1 - _share_met(signs, min_cosine))) if vectors > window else 1


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _signs_for(passes: int, min_cosine: float) -> float:
    """The most signs that windows may share for ``passes`` to give a vector ``LEAST_RECALL`` of its pairs."""
    share = 1 - (1 - LEAST_RECALL) ** (1 / passes)
    return math.log(share * 1.5) / math.log(1 - math.acos(min_cosine) / math.pi)


def _signs(passes: range):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch["embedding"])
            for p in passes:
                planes = np.random.default_rng([p, x.shape[1]]).standard_normal((x.shape[1], 64))
                key = np.packbits(x @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
                number = pa.array(np.full(len(x), p, np.int32))
                yield pa.RecordBatch.from_arrays([number, pa.array(key.view(np.int64)), batch["rep"]], ["pass", "key", "rep"])

    return run


def _window_links(min_cosine: float):
    """For every vector of a window: the first one that it is linked with there, and the leading signs that all of them share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["window"]):
            bounds = run_starts(table["window"].to_numpy())
            for a, b in zip(bounds, bounds[1:]):
                part = table.slice(a, b - a)
                x, rep = _unit(part["embedding"]), part["rep"].to_numpy()
                i, j = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
                labels = joined(np.arange(len(x)), i, j)
                keys = part["key"].to_numpy()
                shared = 64 - ((int(keys.min()) ^ int(keys.max())) & (1 << 64) - 1).bit_length()
                yield pa.RecordBatch.from_arrays([pa.array(rep), pa.array(rep[labels]), pa.array(np.full(len(x), shared, np.int32))], ["a", "b", "signs"])

    return run


def _count_links(min_cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["component", "pair"]):
            bounds = run_starts(table["component"].to_numpy(), table["pair"].to_numpy())
            for a, b in zip(bounds, bounds[1:]):
                part = table.slice(a, b - a)
                x, side, copies = _unit(part["embedding"]), part["part"].to_numpy(), part["copies"].to_numpy()
                near = x @ x.T >= min_cosine
                np.fill_diagonal(near, False)
                if side.min() != side.max():  # two parts of a large component meet: each has its own subgroup for itself
                    near &= side[:, None] != side
                yield pa.RecordBatch.from_arrays([part["rep"].combine_chunks(), pa.array(near @ copies)], ["rep", "links"])

    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, window: int = WINDOW, recall: float = RECALL) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors at a cosine of ``min_cosine`` or
    more, ``component_id`` is the smallest ``vec_id`` reachable over links and
    ``kept`` marks the vector that stands for its component.

    Vectors that are null, empty, zero or hold a null or a value that is not
    finite link with nothing, and neither do vectors of different length. Rows
    with the same vector are copies: they link with each other and are
    compared with the rest once. Repeated or null ids get a row each.
    """
    e = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(e, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(e, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("rep", F.monotonically_increasing_id()), "vectors")
    lengths = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    groups = None
    for n in lengths:
        found = _components_of(distinct.where(F.size("embedding") == n), min_cosine, window, recall)
        groups = found if groups is None else groups.union(found)
    if groups is None:
        none = F.lit(0).cast("long").alias("n_links")
        return rows.select("vec_id", none, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    groups = groups.withColumnRenamed("node", "_rep")
    members = distinct.join(groups, F.col("rep") == F.col("_rep")).select("rep", "embedding", "copies", "least", "component")
    dealt = dealt_pairs(members.drop("least"), "component", "rep", window).repartition("component", "pair").sortWithinPartitions("component", "pair")
    counted = dealt.mapInArrow(_count_links(min_cosine), "rep long, links long").groupBy(F.col("rep").alias("_rep")).agg(F.sum("links").alias("links"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    of = members.select("rep", "component").join(least, "component").join(counted, F.col("rep") == F.col("_rep")).select(F.col("rep").alias("_rep"), "component_id", "links")
    each = distinct.join(of, F.col("rep") == F.col("_rep"), "left").select(
        F.col("embedding").alias("_e"), F.coalesce("component_id", "least").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = rows.join(each, F.col("embedding") == F.col("_e"), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _components_of(distinct: DataFrame, min_cosine: float, window: int, recall: float) -> DataFrame:
    """``node`` and ``component`` of all linked vectors.

    After the first passes, only vectors in dense regions go on: twice as many
    passes in all each time, until their windows have given them enough
    of their pairs or a whole round of passes connects nothing new.
    """
    size = distinct.count()
    rest, done, passes, groups, before = distinct, 0, passes_for(size, min_cosine, window, recall), None, None
    while True:
        met = _windows(rest, min_cosine, window, range(done, done + passes))
        links = met.where("a != b").select("a", "b").distinct()
        groups = stored(connected_components(links if groups is None else groups.union(links)), "vectors")
        connected = groups.where("node != component").count()
        done += passes
        if size <= window or connected == before:
            return groups
        # Windows seldom start where signs change, so their vectors share fewer signs than a pair needs to meet there.
        most = _signs_for(done, min_cosine) / 1.2
        dense = met.groupBy(F.col("a").alias("_rep")).agg(F.avg("signs").alias("signs")).where(F.col("signs") > most)
        rest = stored(rest.join(dense, F.col("rep") == F.col("_rep"), "left_semi"), "vectors")
        size = rest.count()
        if size < 2:
            return groups
        before, passes = connected, done if size > window else 1


def _windows(distinct: DataFrame, min_cosine: float, window: int, passes: range) -> DataFrame:
    """What each vector meets in the windows of ``passes``, a row for each pass: see ``_window_links``."""
    keys = distinct.select("rep", "embedding").mapInArrow(_signs(passes), "pass int, key long, rep long")
    order = ["pass", "key", "rep"]
    ranked = keys.repartitionByRange(*order).sortWithinPartitions(*order).select("rep", "key", F.monotonically_increasing_id().alias("at"))
    ranked = stored(ranked, "vectors")
    sizes = ranked.groupBy(F.shiftright("at", 33).alias("file")).count().orderBy("file").collect()  # one row per partition
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    start = F.create_map(*(F.lit(x) for r, n in zip(sizes, before) for x in (r["file"], n)))
    place = start[F.shiftright("at", 33)] + F.col("at").bitwiseAND((1 << 33) - 1)
    windows = ranked.select(F.col("rep").alias("_rep"), "key", F.floor(place / window).alias("window"))
    dealt = windows.join(distinct, F.col("rep") == F.col("_rep")).select("window", "key", "rep", "embedding")
    met = dealt.repartition("window").sortWithinPartitions("window").mapInArrow(_window_links(min_cosine), "a long, b long, signs int")
    return stored(met, "vectors")
