"""The fact keeps one row per key, resolves corrections, and quarantines what it cannot resolve."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from shelfsight.operators import warehouse
from shelfsight.sources.tables import RETAIL_SCHEMA, read_table


def _row(store, product, dt, amount, status=None, city=1, path=(1, 2, 3, 4), discount=1.0, flag=0, hours=None):
    status = [0] * 24 if status is None else status
    return (
        city, store, *path, product, dt, amount, hours if hours is not None else [0.0] * 24,
        sum(status[6:22]) if status else 0, status, discount, flag, flag, 0.0, 20.0, 60.0, 1.0,
    )


def _panel(spark, rows):
    return spark.createDataFrame(rows, RETAIL_SCHEMA)


def test_repeats_corrections_ties_and_missing_values(spark):
    out = [1] * 5 + [0] * 19
    rows = [
        _row(1, 10, "2024-06-01", 2.0, status=out),
        _row(1, 10, "2024-06-01", 2.0, status=out),  # exact repeat
        _row(1, 10, "2024-06-02", 1.0),
        _row(1, 10, "2024-06-02", 3.5),  # late correction with a larger amount wins
        _row(1, 10, "2024-06-03", 4.0, hours=[1.0] * 24),
        _row(1, 10, "2024-06-03", 4.0, hours=[2.0] * 24),  # tie between different rows
        _row(1, 10, "2024-06-04", None),  # missing amount
        _row(1, 10, "2024-02-30", 1.0),  # not a calendar day
        _row(2, 10, "2024-6-5", 1.0),  # not zero-padded
        _row(2, 11, "2024-06-05", 0.12345, status=None, discount=0.85),
    ]
    raw = _panel(spark, rows)
    fact = {(r.store_id, r.product_id, str(r.dt)): r for r in warehouse.fact_daily_sales(raw).collect()}
    assert set(fact) == {(1, 10, "2024-06-01"), (1, 10, "2024-06-02"), (2, 11, "2024-06-05")}
    assert fact[(1, 10, "2024-06-01")].total_stockout_hours == 5
    assert fact[(1, 10, "2024-06-01")].stockout_flag is True
    assert fact[(1, 10, "2024-06-02")].sale_amount == Decimal("3.5000")
    assert fact[(2, 11, "2024-06-05")].sale_amount == Decimal("0.1235")  # half away from zero
    assert fact[(2, 11, "2024-06-05")].stockout_flag is False

    resolved = warehouse.resolve_keys(raw)
    reasons = sorted(
        (r.reason, r.dt) for r in warehouse.quarantine(raw, resolved).select("reason", "dt").collect()
    )
    assert reasons == [
        ("key_unresolved", "2024-06-03"),
        ("key_unresolved", "2024-06-03"),
        ("value_missing", "2024-02-30"),
        ("value_missing", "2024-06-04"),
        ("value_missing", "2024-6-5"),
    ]


def test_null_status_array_counts_zero_hours(spark):
    rows = [_row(1, 1, "2024-06-01", 1.0, status=None)]
    raw = _panel(spark, rows).withColumn("hours_stock_status", F.lit(None).cast("array<int>"))
    (r,) = warehouse.fact_daily_sales(raw).collect()
    assert r.total_stockout_hours == 0 and r.stockout_flag is False


def test_dimensions_take_the_most_common_value_and_the_smaller_on_ties(spark):
    rows = [
        _row(1, 10, "2024-06-01", 1.0, city=5),
        _row(1, 10, "2024-06-02", 1.0, city=3),
        _row(1, 11, "2024-06-03", 1.0, city=5, path=(9, 9, 9, 9)),
        _row(1, 11, "2024-06-04", 1.0, city=None, path=(1, 1, 1, 1)),
        _row(1, 11, "2024-06-05", 1.0, city=None, path=(1, 1, 1, 1)),
    ]
    raw = _panel(spark, rows)
    fact = warehouse.fact_daily_sales(raw)
    (store,) = warehouse.dim_store(raw, fact).collect()
    assert store.city_id == 5  # two rows of city 5 against one of city 3
    products = {r.product_id: r for r in warehouse.dim_product(raw, fact).collect()}
    assert products[11].management_group_id == 1
    assert products[10].third_category_id == 4
    assert warehouse.missing_dimension_rows(
        fact, warehouse.dim_store(raw, fact), warehouse.dim_product(raw, fact)
    ).count() == 0


def test_fact_plan_has_one_exchange_and_no_python(spark, small_dir):
    from shelfsight.sources.tables import read_table

    raw = read_table(spark, small_dir, "retail_train")
    plan = warehouse.fact_daily_sales(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_an_amount_too_large_for_the_fact_is_quarantined(spark):
    raw = _panel(spark, [_row(1, 10, "2024-06-01", 2e8), _row(1, 10, "2024-06-02", 1.0)])
    assert [str(r.dt) for r in warehouse.fact_daily_sales(raw).collect()] == ["2024-06-02"]
    resolved = warehouse.resolve_keys(raw)
    assert [r.reason for r in warehouse.quarantine(raw, resolved).collect()] == ["value_missing"]


def test_rows_are_dealt_out_before_any_sort(spark, small_dir):
    from shelfsight.sources.tables import read_table

    plan = warehouse.key_versions(read_table(spark, small_dir, "retail_train"))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.partition("Exchange")[2]
    assert before_shuffle and "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_raw_rows_are_read_once_for_the_quarantine(spark, small_dir):
    raw = read_table(spark, small_dir, "retail_train")
    unresolved = spark.createDataFrame([(1, 1, date(2024, 6, 1), True)], "store_id int, product_id int, dt date, conflict boolean")
    plan = warehouse.quarantine(raw, unresolved)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_numbers_fit_the_fact_as_far_as_a_cast_holds_them(spark):
    for column, limit in (("sale_amount", 1e8), ("discount", 1e4), ("precpt", 1e6)):
        edges = [0.0, 1.5, limit - 1e-4, limit - 6e-5, limit - 5e-5, limit - 4e-5, limit, float("nan"), float("inf"), None]
        near = [x for e in edges[2:7] for x in (math.nextafter(e, 0), e, math.nextafter(e, 2 * limit))]
        rows = spark.createDataFrame([(s * v if v is not None else None,) for v in edges + near for s in (1, -1)], f"{column} double")
        found = rows.select(column, warehouse._fits(column, "double").alias("fits"), F.col(column).try_cast(warehouse.FACT_DECIMALS[column]).alias("cast"))
        assert [r[0] for r in found.collect() if r.fits != (r.cast is not None)] == []
