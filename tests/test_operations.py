"""Form validation rules, and keyed merges that equal applying forms one at a time in seq order."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfsight.operators import operations as ops
from shelfsight.sources.snapshots import SnapshotTable
from shelfsight.sources.tables import FORM_SCHEMAS
from shelfsight.streaming.forms import run_form_stream

TS = dt.datetime(2024, 6, 20, 12, 0)


def _retail(spark):
    return spark.createDataFrame([(1, 10), (2, 20)], "store_id int, product_id int")


def _form(seq, dt_text="2024-06-19", store=" 1 ", product="10", amount="3.456", status="In Stock", discount="10",
          flag="Yes", notes="  ok  ", ts=TS):
    return (seq, ts, dt_text, store, product, amount, status, discount, flag, "0", notes)


def test_first_failing_rule_wins(spark):
    forms = spark.createDataFrame(
        [
            _form(1),
            _form(2, dt_text=" "),
            _form(3, dt_text="2024-06-21"),
            _form(4, store="12.0"),
            _form(5, amount="1e2"),
            _form(6, amount="lots"),
            _form(7, amount="-1"),
            _form(8, status="in stock"),
            _form(9, discount="105"),
            _form(10, dt_text="2024-13-01"),
            _form(11, store="3"),
            _form(12, dt_text="2024-6-5", notes="   "),
        ],
        FORM_SCHEMAS["stock_update_forms"],
    )
    rows = {r.seq: r for r in ops.validate_inventory_updates(forms, _retail(spark)).collect()}
    assert {s: rows[s].reject_reason for s in rows} == {
        1: None, 2: "date_missing", 3: "date_future", 4: "id_not_integer", 5: None, 6: "sales_not_numeric",
        7: "sales_negative", 8: "status_invalid", 9: "discount_out_of_range", 10: "date_invalid", 11: "unknown_id",
        12: None,
    }
    assert str(rows[1].sale_amount) == "3.46" and rows[1].holiday_flag == 1 and rows[1].notes == "ok"
    assert str(rows[5].sale_amount) == "100.00"
    assert rows[12].dt == dt.date(2024, 6, 5) and rows[12].notes is None


def _random_forms(n, seed=3):
    rnd = random.Random(seed)
    forms = []
    for seq in range(1, n + 1):
        ts = TS + dt.timedelta(minutes=rnd.randint(-500, 500))  # late arrivals: ts not ordered by seq
        forms.append(_form(seq, dt_text=f"2024-06-1{rnd.randint(0, 3)}", store=str(rnd.choice([1, 2])),
                           product=str(rnd.choice([10, 20])), amount=str(rnd.randint(0, 9)), ts=ts))
    return forms


def _one_at_a_time(forms):
    table = {}
    for f in sorted(forms, key=lambda f: f[0]):
        key = (f[2], int(f[3]), int(f[4]))
        prev = table.get(key)
        table[key] = (f[5], prev[1] if prev else f[1], f[1], prev[3] if prev else f[0])
    return {k: (v[0], v[1], v[2], v[3]) for k, v in table.items()}


def test_merge_equals_sequential_application_in_any_split(spark):
    forms = _random_forms(60)
    df = spark.createDataFrame(forms, FORM_SCHEMAS["stock_update_forms"])
    validated = ops.validate_inventory_updates(df, _retail(spark))
    whole = ops.inventory_table(ops.upsert_inventory_updates(None, validated))
    # Apply in three batches, the later seqs first: arrival order must not matter.
    state = None
    for lo, hi in ((41, 60), (1, 20), (21, 40)):
        state = ops.upsert_inventory_updates(state, validated.filter(F.col("seq").between(lo, hi)))
    split = ops.inventory_table(state)
    replay = ops.inventory_table(ops.upsert_inventory_updates(state, validated))
    def key(r):
        return (str(r.dt), r.store_id, r.product_id)

    a, b, c = (sorted(x.collect(), key=key) for x in (whole, split, replay))
    assert a == b == c
    want = _one_at_a_time(forms)
    got = {(f"{r.dt:%Y-%m-%d}", r.store_id, r.product_id): (str(int(r.sale_amount)), r.created_at, r.updated_at, r.update_id) for r in a}
    assert got == want


def test_decisions_keep_first_recommended_quantity(spark):
    schema = FORM_SCHEMAS["decision_forms"]
    forms = spark.createDataFrame(
        [
            (1, TS, 1, 10, None, 5.0, 4.0, " approved ", "  ", None),
            (2, TS + dt.timedelta(hours=1), 1, 10, None, 9.0, -3.0, "REJECTED", "too much", " Ana "),
            (3, TS, 1, 10, None, 5.0, None, "APPROVED", None, None),
            (4, TS, 2, 20, dt.date(2024, 6, 1), 1.0, 1.0, "maybe", None, None),
        ],
        schema,
    )
    v = ops.validate_decisions(forms, _retail(spark))
    reasons = {r.seq: r.reject_reason for r in v.collect()}
    assert reasons == {1: None, 2: None, 3: "quantity_invalid", 4: "status_invalid"}
    (row,) = ops.decision_table(ops.upsert_decisions(None, v)).collect()
    assert str(row.recommended_qty) == "5.00" and str(row.approved_qty) == "0.00"
    assert row.decision_status == "REJECTED" and row.decided_by == "Ana"
    assert row.decision_date == dt.date(2024, 6, 20) and row.decision_id == 1


def test_stream_in_batches_with_restart_equals_batch_ingest(spark, tmp_path):
    forms = _random_forms(40, seed=11)
    df = spark.createDataFrame(forms, FORM_SCHEMAS["stock_update_forms"])
    staged = []
    for i, part in enumerate((range(31, 41), range(1, 11), range(11, 31))):
        out = tmp_path / f"stage{i}"
        df.filter(F.col("seq").isin(list(part))).coalesce(1).write.parquet(str(out))
        staged.append(next(out.glob("part-*.parquet")))
    retail = _retail(spark)

    def validate(batch):
        return ops.validate_inventory_updates(batch, retail)

    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    # The first run sees two files, one per batch, and stops; the restart picks up the third.
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in (0, 1):
        staged[i].rename(inbox / f"forms-{i}.parquet")
    schema = FORM_SCHEMAS["stock_update_forms"]
    run_form_stream(spark, str(inbox), schema, root, ckpt, validate, ops.upsert_inventory_updates, 1)
    staged[2].rename(inbox / "forms-2.parquet")
    table = run_form_stream(spark, str(inbox), schema, root, ckpt, validate, ops.upsert_inventory_updates, 1)
    assert SnapshotTable(spark, root).meta()["version"] == 3
    streamed = sorted(ops.inventory_table(table.state()).collect())
    batch = sorted(ops.inventory_table(ops.upsert_inventory_updates(None, validate(df))).collect())
    assert streamed == batch


def test_oversized_amounts_are_rejected_and_rejected_forms_are_kept_whole(spark):
    forms = spark.createDataFrame([_form(1, amount="123456789"), _form(2), _form(3, amount="lots")], FORM_SCHEMAS["stock_update_forms"])
    validated = ops.validate_inventory_updates(forms, _retail(spark))
    got = {r.seq: r for r in ops.rejected(forms, validated).collect()}
    assert {s: r.reject_reason for s, r in got.items()} == {1: "sales_too_large", 3: "sales_not_numeric"}
    assert got[3].sale_amount == "lots" and got[3].notes == "  ok  "


def test_a_new_checkpoint_on_an_existing_table_loses_no_form(spark, tmp_path):
    schema, retail = FORM_SCHEMAS["stock_update_forms"], _retail(spark)
    for n in (1, 2):
        spark.createDataFrame([_form(n, dt_text=f"2024-06-0{n}")], schema).write.parquet(f"{tmp_path}/in{n}")
        table = run_form_stream(
            spark, f"{tmp_path}/in{n}", schema, f"{tmp_path}/table", f"{tmp_path}/checkpoint{n}",
            lambda batch: ops.validate_inventory_updates(batch, retail), ops.upsert_inventory_updates,
        )
    assert table.state().count() == 2


def test_a_batch_writes_only_its_own_keys_until_parts_are_merged(spark, tmp_path, monkeypatch):
    from shelfsight.sources import snapshots

    monkeypatch.setattr(snapshots, "MOST_PARTS", 3)
    retail, table, forms = _retail(spark), SnapshotTable(spark, str(tmp_path / "table")), []
    for n in range(1, 6):
        forms += [_form(10 * n, dt_text=f"2024-06-0{n}"), _form(10 * n + 1, dt_text="2024-06-09", amount=str(n))]
        batch = ops.validate_inventory_updates(spark.createDataFrame(forms[-2:], FORM_SCHEMAS["stock_update_forms"]), retail)
        table.commit(ops.upsert_inventory_updates(None, batch), n)
        written = spark.read.parquet(*[str(p) for p in (tmp_path / "table").glob(f"v=00000{n}*/data")]).count()
        assert written == (5 if n == 4 else 2)
    whole = ops.upsert_inventory_updates(None, ops.validate_inventory_updates(spark.createDataFrame(forms, FORM_SCHEMAS["stock_update_forms"]), retail))
    assert sorted(ops.inventory_table(table.state()).collect()) == sorted(ops.inventory_table(whole).collect())
