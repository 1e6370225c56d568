"""The forest learns a known signal, its importances sum to one, and a reloaded model predicts the same."""

import random

import pytest
from pyspark.sql import functions as F

from shelfsight.operators import forecast


def test_forest_beats_the_mean_and_round_trips(spark, tmp_path):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        base = rnd.uniform(0, 10)
        vals = {c: rnd.uniform(0, 1) for c in forecast.MODEL_FEATURES}
        vals["rolling_7_mean"] = base
        rows.append({**vals, "target_next_day_sales": base * 2 + rnd.uniform(-0.1, 0.1), "rolling_7_stockout_days": 0,
                     "store_id": i % 5, "product_id": i})
    df = spark.createDataFrame(rows).withColumn("dt", F.to_date(F.lit("2024-06-20")))
    train, test = df.filter("product_id < 500"), df.filter("product_id >= 500")
    model = forecast.train_forecaster(train, trees=10, depth=6)
    preds = forecast.predict_demand(model, test)
    m = forecast.forecast_metrics(preds).first()
    base = forecast.mean_baseline_metrics(train, test).first()
    assert m.mae < base.baseline_mae and m.rmse < base.baseline_rmse and m.r2 > 0
    imp = forecast.feature_importance(model).collect()
    assert len(imp) == 19 and sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert imp[0].feature == "rolling_7_mean" and imp[0].rank == 1
    path = forecast.save_model(model, str(tmp_path / "model"))
    again = forecast.predict_demand(forecast.load_model(path), test)
    a = sorted((r.product_id, r.predicted_sales) for r in preds.collect())
    b = sorted((r.product_id, r.predicted_sales) for r in again.collect())
    assert a == b


def test_metrics_by_hand(spark):
    df = spark.createDataFrame([(2.0, 1.0), (0.0, 1.0), (4.0, 4.0)], "actual_sales double, predicted_sales double")
    m = forecast.forecast_metrics(df).first()
    assert m.rows == 3 and m.nonzero_rows == 2
    assert m.mae == pytest.approx(2 / 3)
    assert m.rmse == pytest.approx((2 / 3) ** 0.5)
    assert m.mape_pct == pytest.approx(25.0)
    assert m.r2 == pytest.approx(1 - 2 / 8)


def test_training_keeps_places_and_deals_rows_out_evenly(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    columns = [F.rand(i).alias(c) for i, c in enumerate([*forecast.MODEL_FEATURES, forecast.LABEL])]
    given = []
    fit = forecast.Pipeline.fit
    monkeypatch.setattr(forecast.Pipeline, "fit", lambda self, rows: given.append(rows) or fit(self, rows))
    model = forecast.train_forecaster(spark.range(0, 900, 1, cores + 1).select(*columns), trees=2, depth=2)
    assert model.stages[-1].getCacheNodeIds()
    sizes = given[0].rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 2 * cores and max(sizes) <= 1.5 * min(sizes)
