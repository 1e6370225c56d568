"""Tables that stay at one place between runs and are replaced together.

Each replacement is written to a folder of its own beside the earlier ones and
counts once it is complete, so readers always find tables of one and the same
run, and keep them while the next is being written. A run is named after the
version of the input it was made from, by which later runs see that there is
nothing to do. Earlier runs are left to the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsight.sources.sinks import input_fingerprint, mark_complete, path_exists, subfolders
from shelfsight.sources.tables import table_path
from shelfsight.sources.workspace import source_key, workspace_dir

COMPLETE = "_COMPLETE"


class Run:
    """The tables of one complete run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.number, self.version = int(path.rsplit("/", 1)[1].split("-")[0]), path.rsplit("-", 2)[1]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


class Publication:
    """The place of tables called ``name`` that are made from the data in ``source``."""

    def __init__(self, spark: SparkSession, name: str, source: str):
        self.spark = spark
        self.root = f"{workspace_dir(spark)}/shelfsight/published/{name}/{source_key(source.rstrip('/'))}"

    def runs(self) -> list[Run]:
        """All complete runs, the oldest first."""
        names = [n for n in subfolders(self.spark, self.root) if path_exists(self.spark, f"{self.root}/{n}/{COMPLETE}")]
        return [Run(self.spark, f"{self.root}/{n}") for n in sorted(names)]

    def latest(self) -> Run | None:
        return (self.runs() or [None])[-1]

    def of_version(self, version: str) -> Run | None:
        """The newest run made from this version of the input."""
        return ([r for r in self.runs() if r.version == version] or [None])[-1]

    def replace(self, version: str, write: Callable[[str], None]) -> Run:
        """Let ``write`` fill a new folder; readers find it from the moment it is complete."""
        number = max((r.number for r in self.runs()), default=0) + 1
        path = f"{self.root}/{number:06d}-{version}-{uuid.uuid4().hex[:8]}"
        write(path)
        mark_complete(self.spark, f"{path}/{COMPLETE}")
        return Run(self.spark, path)

    def current(self, version: str, write: Callable[[str], None]) -> Run:
        """The latest run if it is of this version, else a new one."""
        latest = self.latest()
        return latest if latest and latest.version == version else self.replace(version, write)


def input_version(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A short name for the files that the tables consist of at the moment."""
    return source_key(input_fingerprint(spark, [table_path(data_dir, t) for t in tables]))
