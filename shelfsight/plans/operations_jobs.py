"""Operational jobs over the form logs: validation, keyed merges, streams and lookups."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.functions.exprs import utc_date
from shelfsight.operators import operations as ops
from shelfsight.operators import quality
from shelfsight.plans import retail_jobs
from shelfsight.sources.published import Publication, Run
from shelfsight.sources import sinks
from shelfsight.sources.sinks import input_fingerprint, is_directory
from shelfsight.sources.snapshots import SnapshotTable
from shelfsight.sources.tables import FORM_SCHEMAS, read_table, table_path
from shelfsight.sources.workspace import new_run_dir, source_key, workspace_dir
from shelfsight.streaming.forms import run_form_stream

# Day of review for decision lookups and the day the reorder worklist is reviewed.
DECISION_HISTORY_AS_OF = "2024-07-10"
WORKLIST_AS_OF = "2024-06-24"


class FormLog(NamedTuple):
    """A log of submitted forms and how it becomes a keyed table."""

    table: str
    validate: Callable[[DataFrame, DataFrame], DataFrame]
    key: list[str]
    values: list[str]
    first_values: tuple[str, ...] = ()


FORM_LOGS = {
    "stock_updates": FormLog("stock_update_forms", ops.validate_inventory_updates, ops.INVENTORY_KEY, ops.INVENTORY_VALUES),
    "decisions": FormLog("decision_forms", ops.validate_decisions, ops.DECISION_KEY, ops.DECISION_VALUES, ("recommended_qty",)),
    "alert_actions": FormLog("alert_action_forms", ops.validate_alert_actions, ops.ALERT_KEY, ops.ALERT_VALUES),
}


def _retail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_train").select("store_id", "product_id")


def validated_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_inventory_updates(read_table(spark, data_dir, "stock_update_forms"), _retail(spark, data_dir))


def ingest(spark: SparkSession, forms: DataFrame, validated: DataFrame, merge, name: str) -> SnapshotTable:
    """Quarantine rejects, merge accepted forms into a new snapshot and commit it with its last seq."""
    out = new_run_dir(spark, name)
    ops.rejected(forms, validated).write.mode("overwrite").parquet(f"{out}/quarantine")
    table = SnapshotTable(spark, f"{out}/table")
    table.commit(merge(None, validated))
    return table


def inventory_state(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = read_table(spark, data_dir, "stock_update_forms")
    validated = ops.validate_inventory_updates(forms, _retail(spark, data_dir))
    return ingest(spark, forms, validated, ops.upsert_inventory_updates, "inventory_updates").state()


def inventory_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inventory_table(inventory_state(spark, data_dir))


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = read_table(spark, data_dir, "decision_forms")
    validated = ops.validate_decisions(forms, _retail(spark, data_dir))
    return ops.decision_table(ingest(spark, forms, validated, ops.upsert_decisions, "decisions").state())


def alert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = read_table(spark, data_dir, "alert_action_forms")
    validated = ops.validate_alert_actions(forms, _retail(spark, data_dir))
    return ops.alert_table(ingest(spark, forms, validated, ops.upsert_alert_actions, "alert_actions").state())


def inventory_update_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "inventory_validation")
    v = validated_inventory(spark, data_dir)
    ops.rejected(read_table(spark, data_dir, "stock_update_forms"), v).write.mode("overwrite").parquet(f"{out}/quarantine")
    return v.drop("ts")


def inventory_update_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_updates(spark, data_dir)


def decision_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions(spark, data_dir)


def alert_action_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_actions(spark, data_dir)


#: Runs whose changes are read side by side; the next run takes all of them over.
MOST_LOAD_RUNS = 30


def _counted(runs: list[Run]) -> dict[str, tuple[str, Run]]:
    """Each load's version and the last run that has it."""
    return {r["load"]: (r["version"], run) for run in runs for r in run.table("loads").collect()}  # one row a day


def loaded_changes(runs: list[Run]) -> DataFrame:
    """The changes of every load, from the run that loaded it last."""
    loads: dict[int, list[str]] = {}
    for load, (_, run) in _counted(runs).items():
        loads.setdefault(run.number, []).append(load)
    parts = [run.table("changes").where(F.col("load").isin(loads[run.number])) for run in runs if run.number in loads]
    return reduce(DataFrame.unionByName, parts)


def apply_daily_loads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Bring the lasting table of one form log up to date by the days that it lacks, and report every load.

    Changes are stored by load, so days that an earlier run brought are left
    alone. A day whose forms have changed since, for instance by late arrivals,
    is loaded anew and counts instead of its earlier version; ``seq`` decides
    between forms, so order does not matter.
    """
    log = FORM_LOGS[name]
    forms = read_table(spark, data_dir, log.table)
    validated = log.validate(forms, _retail(spark, data_dir)).withColumn("load", utc_date(F.col("ts")).cast("string"))
    dated = spark.read.parquet(sinks.save_table(validated, f"{new_run_dir(spark, f'daily_{name}')}/validated"))

    digest = F.hex(F.bit_xor(F.xxhash64(F.to_json(F.struct(*dated.columns)))))
    loads = dated.groupBy("load").agg(
        F.count(F.lit(1)).alias("forms"),
        F.count("reject_reason").alias("rejected"),
        F.concat_ws("-", F.count(F.lit(1)).cast("string"), digest).alias("version"),
    )
    place = Publication(spark, f"daily_{name}", data_dir)
    runs = place.runs()
    known = {load: version for load, (version, _) in _counted(runs).items()}
    pending = [r["load"] for r in loads.collect() if known.get(r["load"]) != r["version"]]

    def write(folder: str) -> None:
        new = dated.where(F.col("load").isin(pending))
        changes, listed = ops.load_changes(new, log.key, log.values, log.first_values), loads.where(F.col("load").isin(pending))
        if len({run.number for _, run in _counted(runs).values()}) >= MOST_LOAD_RUNS:
            changes = changes.unionByName(loaded_changes(runs).where(~F.col("load").isin(pending)))
            listed = loads
        changes.write.partitionBy("load").parquet(f"{folder}/changes")
        ops.rejected(forms, new).write.parquet(f"{folder}/quarantine")
        sinks.save_table(listed, f"{folder}/loads")

    if pending:
        runs = [*runs, place.replace("loads", write)]
    if not runs:
        return ops.load_report(loads.drop("version"), ops.load_changes(dated, log.key, log.values, log.first_values), log.key).select(F.lit(name).alias("log"), "*")
    return ops.load_report(loads.drop("version"), loaded_changes(runs), log.key).select(F.lit(name).alias("log"), "*")


def operations_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three form logs day by day to tables that last between runs; one row per log and day."""
    return reduce(DataFrame.unionByName, [apply_daily_loads(spark, data_dir, name) for name in FORM_LOGS])


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the sales fact and the three form logs kept out, by load and reason."""
    raw = retail_jobs.raw_train(spark, data_dir)
    kept_out = retail_jobs.fact_quarantine(spark, data_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    delivered = raw.agg(F.count(F.lit(1)).alias("load_rows"))
    summary = kept_out.crossJoin(delivered).select(F.lit("fact").alias("source"), F.lit("all").alias("load"), "reason", "rows", "load_rows")
    for name, log in FORM_LOGS.items():
        checked = log.validate(read_table(spark, data_dir, log.table), _retail(spark, data_dir))
        rows = checked.select(utc_date(F.col("ts")).cast("string").alias("load"), F.col("reject_reason").alias("reason"))
        summary = summary.unionByName(quality.rejection_counts(rows, name))
    return summary


def _stream_dir(spark: SparkSession, table: str, source: str) -> str:
    """Where the stream over ``source`` keeps its table and progress, so that a later run resumes it.

    A folder may gain files; a single file that was replaced is a new source.
    """
    known_by = source if is_directory(spark, source) else input_fingerprint(spark, [source])
    return f"{workspace_dir(spark)}/shelfsight/streams/{table}/{source_key(known_by)}"


def _stream(spark: SparkSession, data_dir: str, table: str, validate, merge, files_per_batch=None) -> SnapshotTable:
    out = _stream_dir(spark, table, table_path(data_dir, table))
    retail = _retail(spark, data_dir)
    return run_form_stream(
        spark,
        table_path(data_dir, table),
        FORM_SCHEMAS[table],
        f"{out}/table",
        f"{out}/checkpoint",
        lambda batch: validate(batch, retail),
        merge,
        files_per_batch,
    )


def inventory_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _stream(spark, data_dir, "stock_update_forms", ops.validate_inventory_updates, ops.upsert_inventory_updates)
    return ops.inventory_table(t.state())


def alert_action_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _stream(spark, data_dir, "alert_action_forms", ops.validate_alert_actions, ops.upsert_alert_actions)
    return ops.alert_table(t.state())


def recent_inventory_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stores, products = retail_jobs.dimensions(spark, data_dir)
    return ops.recent_inventory_updates(inventory_updates(spark, data_dir), stores, products)


def inventory_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inventory_update_summary(inventory_updates(spark, data_dir))


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stores, products = retail_jobs.dimensions(spark, data_dir)
    return ops.decision_history(decisions(spark, data_dir), stores, products, as_of=DECISION_HISTORY_AS_OF)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decision_summary(decisions(spark, data_dir))


def reorder_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reorder_worklist(retail_jobs.recs_internal(spark, data_dir), decisions(spark, data_dir), WORKLIST_AS_OF)


def worklist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the worklist's day."""
    return ops.worklist_totals(retail_jobs.recs_internal(spark, data_dir), decisions(spark, data_dir), WORKLIST_AS_OF)


def actionable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.actionable_alerts(retail_jobs.recs_internal(spark, data_dir), alert_actions(spark, data_dir))


def alerts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.alerts_summary(retail_jobs.recs_internal(spark, data_dir), alert_actions(spark, data_dir))


def key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfsight.operators import replenishment

    recs = retail_jobs.recs_internal(spark, data_dir)
    d = decisions(spark, data_dir)
    return replenishment.key_catalog(
        {
            "store": (recs, "store_id"),
            "product": (recs, "product_id"),
            "decision_store": (d, "store_id"),
            "decision_product": (d, "product_id"),
        }
    )
