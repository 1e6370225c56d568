"""Connected components of a graph whose links are a DataFrame.

Alternates the two star operations of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014): each pass hangs a node's neighbours under
the smallest of them, which shortens every path until all components are
stars around their smallest node. Links stay distributed throughout, and
each pass is written to the shared workspace, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    under = both.where("b > a").join(least, F.col("a") == F.col("u"))
    return under.select(F.col("b").alias("a"), F.least("u", "m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    moved = links.join(least, F.col("a") == F.col("u")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("u", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links``: two columns of one sortable type; direction, repeats and links
    of a node to itself don't matter, rows with a null are left out. Returns
    ``node`` and ``component`` (the smallest node it reaches); nodes without
    a link to another node are not in the result.
    """
    x, y = links.columns
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(f"`{x}` != `{y}`").distinct()
    links = stored(links, "components")
    before = None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = stored(_small_star(_large_star(links)), "components")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
