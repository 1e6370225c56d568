"""A keyed table on shared storage that grows by the changes of each batch.

A batch writes the merged state of its own keys to a folder of its own, so its
cost follows the batch and not the table. Readers merge the folders by key.
Merging the same changes twice gives the same table, so a batch that is
applied again after a restart does no harm. Every ``MOST_PARTS`` batches the
parts are merged into one, from which readers start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.sources.sinks import path_exists, subfolders

#: Folders that a reader merges at most.
MOST_PARTS = 16

STATE = ["last", "last_seq", "first", "first_seq"]


def merge_states(states: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Combine states per key: the smallest ``seq`` keeps the first write, the largest the last.

    ``min_by`` and ``max_by`` aggregate partially on each executor, so a key
    with very many submissions is merged from partial states.
    """
    return states.groupBy(*(key or [c for c in states.columns if c not in STATE])).agg(
        F.max_by("last", "last_seq").alias("last"),
        F.max("last_seq").alias("last_seq"),
        F.min_by("first", "first_seq").alias("first"),
        F.min("first_seq").alias("first_seq"),
    )


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parts(self) -> list[str]:
        """Complete parts, from the last one that holds the whole table."""
        names = sorted(n for n in subfolders(self.spark, self.root) if n.startswith("v="))
        names = [n for n in names if path_exists(self.spark, f"{self.root}/{n}/_meta/_SUCCESS")]
        whole = [i for i, n in enumerate(names) if n.endswith("-whole")]
        return names[whole[-1] :] if whole else names

    def state(self) -> DataFrame | None:
        """The merged state of all keys; nothing if no batch was committed yet."""
        parts = self._parts()
        return merge_states(self.spark.read.parquet(*[f"{self.root}/{n}/data" for n in parts])) if parts else None

    def meta(self) -> dict:
        """Number of the last part, and the last ``seq`` and streaming batch in it."""
        parts = self._parts()
        if not parts:
            return {"version": 0, "last_seq": None, "batch_id": -1}
        row = self.spark.read.parquet(f"{self.root}/{parts[-1]}/_meta").first()
        return {"version": int(parts[-1][2:8]), "last_seq": row["last_seq"], "batch_id": row["batch_id"]}

    def commit(self, changes: DataFrame, batch_id: int = -1) -> None:
        """Add the state of a batch's keys; the marker is written last, so a torn write is ignored."""
        parts = self._parts()
        name = f"v={int(parts[-1][2:8]) + 1 if parts else 1:06d}"
        if len(parts) >= MOST_PARTS:
            changes, name = merge_states(self.state().unionByName(changes)), f"{name}-whole"
        changes.write.mode("overwrite").parquet(f"{self.root}/{name}/data")
        written = self.spark.read.parquet(f"{self.root}/{name}/data")
        meta = written.agg(F.max("last_seq").alias("last_seq"), F.count(F.lit(1)).alias("rows"))
        meta.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{name}/_meta")
