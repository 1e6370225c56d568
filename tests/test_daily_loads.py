"""Daily loads continue from the tables of earlier runs and end where one load of the whole log would."""

import datetime as dt

from pyspark.sql import functions as F

from shelfsight.operators import operations as ops
from shelfsight.plans import operations_jobs as jobs
from shelfsight.sources.published import Publication
from shelfsight.sources.tables import FORM_SCHEMAS, RETAIL_SCHEMA


def _form(seq, day, store=1, status="OPEN"):
    return (seq, dt.datetime(2024, 6, day, 12), store, 10, "HIGH", status, None)


def _write(spark, folder, forms):
    spark.createDataFrame(forms, FORM_SCHEMAS["alert_action_forms"]).write.mode("overwrite").parquet(f"{folder}/alert_action_forms.parquet")


def _report(spark, folder):
    rows = jobs.apply_daily_loads(spark, folder, "alert_actions").orderBy("load_date").collect()
    return [(r.load_date.day, r.forms, r.rejected, r.new_keys, r.updated_keys, r.total_keys) for r in rows]


def test_loads_continue_resume_and_take_late_forms(spark, tmp_path):
    folder = str(tmp_path)
    retail = spark.range(1, 4).select(*[(F.col("id") if c == "store_id" else F.lit(10 if c == "product_id" else None)).cast(t.dataType).alias(c)
                                        for c, t in zip(RETAIL_SCHEMA.names, RETAIL_SCHEMA)])
    retail.write.parquet(f"{folder}/retail_train.parquet")
    first = [_form(1, 20), _form(2, 20, store=2), _form(3, 20, status="closed"), _form(5, 21, status="RESOLVED")]
    _write(spark, folder, first)
    table = Publication(spark, "daily_alert_actions", folder)
    assert _report(spark, folder) == [(20, 3, 1, 2, 0, 2), (21, 1, 0, 0, 1, 2)]
    assert len(table.runs()) == 1
    assert _report(spark, folder) == [(20, 3, 1, 2, 0, 2), (21, 1, 0, 0, 1, 2)]
    assert len(table.runs()) == 1  # nothing to load, nothing written

    # A new day whose form for store 1 is older by number than what the table holds, and a late form for the first day.
    _write(spark, folder, [*first, _form(4, 22), _form(6, 22, store=3), _form(7, 20, store=2, status="REVIEWED")])
    assert _report(spark, folder) == [(20, 4, 1, 2, 0, 2), (21, 1, 0, 0, 1, 2), (22, 2, 0, 1, 0, 3)]
    assert {r.load.day for r in table.latest().table("changes").select("load").collect()} == {20, 22}
    quarantined = table.latest().table("quarantine").select("action_status", "reject_reason")
    assert [tuple(r) for r in quarantined.collect()] == [("closed", "status_invalid")]

    whole = {(r.store_id, r.action_status) for r in jobs.alert_actions(spark, folder).collect()}
    lasting = ops.merge_states(jobs.loaded_changes(table.runs()).drop("load"), ops.ALERT_KEY)
    assert {(r.store_id, r.action_status) for r in ops.alert_table(lasting).collect()} == whole == {(1, "RESOLVED"), (2, "REVIEWED"), (3, "OPEN")}


def test_many_runs_are_taken_over_by_the_next(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MOST_LOAD_RUNS", 2)
    folder, forms = str(tmp_path), []
    retail = spark.createDataFrame([(None,) * 19], RETAIL_SCHEMA).withColumns({"store_id": F.lit(1), "product_id": F.lit(10)})
    retail.write.parquet(f"{folder}/retail_train.parquet")
    for day in (20, 21, 22):
        forms.append(_form(day, day))
        _write(spark, folder, forms)
        assert _report(spark, folder) == [(d, 1, 0, int(d == 20), int(d > 20), 1) for d in range(20, day + 1)]
    last = Publication(spark, "daily_alert_actions", folder).latest()
    assert {r.load[-2:] for r in last.table("loads").collect()} == {"20", "21", "22"} and last.table("changes").count() == 3
