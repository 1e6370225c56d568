"""Continuous application of form submissions with Structured Streaming.

The form log is read as a file stream. Each micro-batch is validated, its
rejects are written to a folder of the batch, and the merged state of its
accepted forms is added to the table. Progress is checkpointed by Spark; a
batch that runs again after a restart is added again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsight.operators import operations
from shelfsight.sources.sinks import is_directory
from shelfsight.sources.snapshots import SnapshotTable

Validator = Callable[[DataFrame], DataFrame]
Merger = Callable[[DataFrame | None, DataFrame], DataFrame]


def merge_batch(
    table: SnapshotTable, quarantine_dir: str, validate: Validator, merge: Merger
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: validate, quarantine, merge, commit.

    Merging a batch again changes nothing, so a replay needs no special case,
    and neither does a new checkpoint whose batch ids start over.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            validated = validate(batch)
            operations.rejected(batch, validated).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
            table.commit(merge(None, validated), batch_id)
        finally:
            batch.unpersist()

    return apply


def run_form_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_root: str,
    checkpoint_dir: str,
    validate: Validator,
    merge: Merger,
    files_per_batch: int | None = None,
) -> SnapshotTable:
    """Stream the form files under ``source_dir`` into the keyed table at ``table_root``.

    Runs until every file present has been processed (an available-now
    trigger); scheduled again, it resumes from the checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, source_dir):
        # A single-file table: watch its folder for files of that name.
        folder, name = source_dir.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source_dir = folder
    stream = reader.parquet(source_dir)
    table = SnapshotTable(spark, table_root)
    writer = stream.writeStream.foreachBatch(merge_batch(table, f"{checkpoint_dir}_quarantine", validate, merge)).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return table
