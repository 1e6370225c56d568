"""Window features count rows within a series; recommendations follow the reorder rules."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfsight.operators import features, forecast

FACT_SCHEMA = (
    "store_id int, product_id int, dt date, sale_amount decimal(12,4), stock_hour6_22_cnt int, "
    "total_stockout_hours int, stockout_flag boolean, discount decimal(8,4), holiday_flag int, activity_flag int, "
    "precpt decimal(10,4), avg_temperature decimal(10,4), avg_humidity decimal(10,4), avg_wind_level decimal(10,4)"
)


def _fact(spark, sales, hours=None, store=1, product=7, start=dt.date(2024, 6, 10)):
    hours = hours or [0] * len(sales)
    rows = [
        (store, product, start + dt.timedelta(days=i), Decimal(str(s)), 0, h, h > 0, Decimal("1"), 0, 0,
         Decimal("0"), Decimal("20"), Decimal("55"), Decimal("1"))
        for i, (s, h) in enumerate(zip(sales, hours))
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_lags_rolling_and_target_by_hand(spark):
    sales = [1, 2, 3, 4, 5, 6, 7, 8]
    hours = [0, 3, 0, 5, 1, 0, 2, 4]
    rows = features.feature_table(_fact(spark, sales, hours), keep_frame_totals=True).orderBy("dt").collect()
    assert [r.lag_1_sales for r in rows][:2] == [None, Decimal("1.0000")]
    assert rows[3].lag_3_sales == Decimal("1.0000")
    assert rows[7].lag_7_sales == Decimal("1.0000") and rows[6].lag_7_sales is None
    assert rows[0].rolling_3_mean == 1.0 and rows[2].rolling_3_mean == 2.0
    assert rows[7].rolling_7_mean == pytest.approx(5.0)
    assert rows[7].rolling_7_std == pytest.approx(2.0)  # population deviation of 2..8
    assert rows[7].rolling_7_stockout_days == 5 and rows[7].rolling_7_stockout_hours == 15
    assert rows[1].lag_1_stockout is False and rows[2].lag_1_stockout is True
    assert rows[7].target_next_day_sales is None and rows[0].target_next_day_sales == Decimal("2.0000")
    assert rows[7].rolling_7_sum == Decimal("35.0000") and rows[7].rolling_7_rows == 7
    # 2024-06-15 is a Saturday
    assert rows[5].day_of_week == 6 and rows[5].is_weekend is True and rows[0].day_of_week == 1


def test_series_are_independent_and_plan_shuffles_once(spark):
    a = _fact(spark, [1, 1, 1], store=1)
    b = _fact(spark, [9, 9, 9], store=2)
    feats = features.feature_table(a.unionByName(b).repartition("store_id", "product_id"))
    plan = feats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    rows = {(r.store_id, str(r.dt)): r for r in feats.collect()}
    assert rows[(2, "2024-06-10")].lag_1_sales is None
    assert rows[(1, "2024-06-12")].rolling_3_mean == 1.0


def test_risk_priority_and_quantity_rules(spark):
    schema = (
        "store_id int, product_id int, dt date, actual_sales double, predicted_sales double, stockout_risk string, "
        "rolling_7_stockout_days int, rolling_7_mean double, rolling_7_sum decimal(22,4), rolling_7_rows int"
    )
    d = dt.date(2024, 6, 20)
    preds = spark.createDataFrame(
        [
            (1, 1, d, 1.0, 1.4, "HIGH", 6, 1.4, Decimal("9.8"), 7),  # HIGH risk below 1.5 gets LOW priority
            (1, 2, d, 1.0, 1.5, "HIGH", 6, 1.5, Decimal("10.5"), 7),  # 7 x 1.5 = 10.5 rounds half to even: 10
            (1, 3, d, 1.0, 1.0, "MEDIUM", 3, 1.0, Decimal("3.0"), 3),
            (1, 4, d, 0.0, 0.0, "LOW", 0, 0.0, Decimal("0"), 7),  # never below 1
        ],
        schema,
    )
    products = spark.createDataFrame([(p, 0, 1, 2, 3) for p in (1, 2, 3, 4)], "product_id int, management_group_id int, "
                                     "first_category_id int, second_category_id int, third_category_id int")
    recs = {r.product_id: r for r in forecast.recommendations(preds, products).collect()}
    assert recs[1].replenishment_priority == "LOW"
    assert recs[2].replenishment_priority == "HIGH" and recs[2].recommended_reorder_qty == 10.0
    assert recs[3].replenishment_priority == "MEDIUM" and recs[3].recommended_reorder_qty == 7.0
    assert recs[4].recommended_reorder_qty == 1.0
    assert all(r.risk_explanation and r.stockout_risk in r.risk_explanation for r in recs.values())


def test_stockout_risk_thresholds(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(5, 1.5), (5, 1.49), (3, 0.0), (0, 1.0), (2, 0.99)], "d int, m double")
    got = [r.r for r in df.select(features.stockout_risk(F.col("d"), F.col("m")).alias("r")).collect()]
    assert got == ["HIGH", "MEDIUM", "MEDIUM", "MEDIUM", "LOW"]
