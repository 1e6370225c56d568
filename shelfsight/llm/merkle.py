"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each row is reduced to a digest, its leaf. Within a part of the dataset (such
as a language) leaves stand in a fixed order, and every ``FAN_OUT`` neighbours
become the digest of their own digests until one is left, the part's subroot.
Subroots form a tree of the same kind, whose top is the root. Whoever holds the
root can check a single row with its path: the digests beside it on each level.

The place of a row is a number, and its digits in base ``FAN_OUT`` name the
nodes above it. Grouping these digits away one by one nests a block of
``BLOCK`` neighbours into one row, whatever the size of the part. Blocks are
the leaves of the next, far smaller round. On the way back each block
gets the path above it and turns its nested digests into one path per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.common import stored

FAN_OUT = 8
#: Levels of the tree that one nested row holds, and the leaves below them.
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS

NO_PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values in a form without ambiguity: ``-`` for null, else byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside it; any change of the leaf changes it."""
    return F.aggregate(path, leaf, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of a path's digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``part``, ``hash`` and ``item`` with the row's ``rank`` by ``place`` in its part and the part's ``size``.

    Spark sorts the rows by ranges, so a part of any size is spread over many
    tasks. A row's rank is its number in its own range plus the part's rows in
    earlier ranges, of which there is one small count each.
    """
    order = ["part", "place", "hash"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    rows = stored(rows.drop("place"), "merkle-leaves").withColumn("range", F.shiftright("number", 33))
    counts = rows.groupBy("part", "range").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    part = Window.partitionBy("part")
    before = F.sum("rows").over(part.orderBy("range")) - F.col("rows")
    counts = counts.select("part", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(part).alias("size"))
    return rows.join(counts, ["part", "range"]).select("part", "size", (F.col("number") + F.col("shift")).alias("rank"), "hash", "item")


def _digit(level: int) -> Column:
    return F.expr(f"cast(rank div {FAN_OUT**level} % {FAN_OUT} as int)").alias(f"digit{level}")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes, with its digest and the nodes below nested level by level."""
    levels = F.when(F.col("size") > 1, F.length(F.conv((F.col("size") - 1).cast("string"), 10, FAN_OUT))).otherwise(0)
    above = ["part", "size", "levels", "block"]
    digits = [_digit(level) for level in range(BLOCK_LEVELS)]
    block = F.expr(f"rank div {BLOCK}").alias("block")
    rows = nodes.select("part", "size", levels.alias("levels"), block, *digits, "hash", F.col("item").alias("below"))
    rows = rows.repartition("part", "block")
    for level in range(BLOCK_LEVELS):
        run = F.sort_array(F.collect_list(F.struct(f"digit{level}", "hash", "below")))
        rows = rows.groupBy(*above, *[f"digit{n}" for n in range(level + 1, BLOCK_LEVELS)]).agg(run.alias("below"))
        digests = F.col("below.hash")
        # Nothing is hashed above the level on which a single node is left.
        node = F.when(F.col("levels") > level, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        rows = rows.withColumn("hash", node)
    return rows


def _climbed(rows: DataFrame) -> list[DataFrame]:
    """The blocks of every round; the last round has one block per part, with the part's top digest."""
    nodes = _ranked(rows)
    rounds, size = [], rows.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    while True:
        blocks = stored(_nested(nodes), "merkle-blocks")
        rounds.append(blocks)
        if size <= BLOCK:
            return rounds
        size = -(-size // BLOCK)
        blocks_in_part = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}")
        nodes = blocks.select("part", blocks_in_part.alias("size"), F.col("block").alias("rank"), "hash", F.struct("block").alias("item"))


def _paths(nodes: Column, level: int, beside: list[Column]) -> Column:
    """The items nested below ``nodes``, each with its digest and its path up to its block."""

    def one(node: Column, i: Column) -> Column:
        digests = nodes["hash"]
        left, right = F.slice(digests, F.lit(1), i), F.slice(digests, i + 2, F.lit(FAN_OUT))
        sides = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        if level:
            return _paths(node["below"], level - 1, [sides, *beside])
        path = F.slice(F.array(sides, *beside), F.lit(1), F.least(F.col("levels"), F.lit(BLOCK_LEVELS)))
        return F.struct(node["below"].alias("item"), node["hash"].alias("leaf"), path.alias("path"))

    found = F.transform(nodes, one)
    return F.flatten(found) if level else found


def _descended(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Items of the first round with their whole path, given ``above`` and ``tops`` for each part."""
    known = tops.select("part", F.lit(0).cast("long").alias("block"), "above", "tops")
    for blocks in reversed(rounds):
        both = blocks.select("part", "block", "levels", "below").unionByName(known, allowMissingColumns=True)
        columns = [F.first(c, ignorenulls=True).alias(c) for c in ("levels", "below", "above", "tops")]
        met = both.groupBy("part", "block").agg(*columns)
        found = met.select("part", "above", "tops", F.explode(_paths(F.col("below"), BLOCK_LEVELS - 1, [])).alias("x"))
        found = found.select("part", "x.item", "x.leaf", F.concat("x.path", "above").alias("above"), "tops")
        known = found.select("part", "item.*", "above", "tops") if blocks is not rounds[0] else found
    return known


def manifest(rows: DataFrame, leaf: Column, part_by: str = "lang", order_by: str = "doc_id", keep: list[Column] | None = None) -> DataFrame:
    """Every row's proof: the columns ``keep`` (``order_by`` by default), ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the row's digest, such as ``row_digest`` of its columns. Rows
    are grouped into parts by the text of ``part_by`` and ordered by
    ``order_by`` inside them. ``path`` lists, from the leaf up to the root, the
    joined digests to the ``left`` and to the ``right`` of the row's own.

    A null part is a part like any other and comes first, as do null values of
    ``order_by``. Rows that tie there follow by their digest; repeated rows are
    leaves of their own with equal digests. A single row is its own root and
    has an empty path. An empty table gives an empty result. Columns not named are
    ignored, whatever they are called.
    """
    keep = keep or [F.col(order_by)]
    # A null part gets a name that no text has and that sorts before all of them.
    part = F.coalesce(F.concat(F.lit("="), F.col(part_by).cast("string")), F.lit("-"))
    leaves = rows.select(part.alias("part"), F.col(order_by).alias("place"), leaf.alias("hash"), F.struct(*keep).alias("item"))
    parts = _climbed(stored(leaves, "merkle-digests"))

    subroots = parts[-1].select(F.lit("").alias("part"), F.col("part").alias("place"), "hash", F.struct(F.col("part").alias("name"), F.col("hash").alias("subroot")).alias("item"))
    whole = _climbed(subroots)
    no_path = F.array().cast(NO_PATH).alias("above")
    root = whole[-1].select("part", no_path, F.struct(F.col("hash").alias("root")).alias("tops"))
    tops = _descended(whole, root).select(F.col("item.name").alias("part"), "above", F.struct("item.subroot", "tops.root").alias("tops"))

    return _descended(parts, tops).select("item.*", "leaf", "tops.subroot", "tops.root", F.col("above").alias("path"))


def document_manifest(docs: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """The manifest of a table of documents, whose leaves cover id, source, language, length and text."""
    leaf = row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    return manifest(docs, leaf, keep=keep)
