"""Counts of rejected rows, and checks of what the input files really hold."""

import numpy as np
import pandas as pd
import pytest

from shelfsight.operators import quality
from shelfsight.plans import retail_jobs
from shelfsight.sources import sinks
from shelfsight.sources.tables import RETAIL_SCHEMA, read_table


def test_rejections_count_every_row_beside_the_whole_load(spark):
    rows = spark.createDataFrame([("a", "late"), ("a", "late"), ("a", None), ("b", None)], "load string, reason string")
    assert [tuple(r) for r in quality.rejection_counts(rows, "forms").collect()] == [("forms", "a", "late", 2, 3)]


def test_a_renamed_column_fails_the_load_and_shows_in_the_comparison(spark, tmp_path):
    panel = spark.createDataFrame([], RETAIL_SCHEMA)
    panel.write.parquet(f"{tmp_path}/retail_train.parquet")
    panel.withColumnRenamed("discount", "rebate").write.parquet(f"{tmp_path}/retail_eval.parquet")
    with pytest.raises(ValueError, match="retail_eval lacks the columns discount"):
        read_table(spark, str(tmp_path), "retail_eval")
    found = {r.column_name: (r.train_type, r.eval_type) for r in retail_jobs.compare_tables(spark, str(tmp_path)).collect()}
    assert found["discount"] == ("double", None) and found["rebate"] == (None, "double") and found["dt"] == ("string", "string")


def test_copies_are_told_from_rows_with_nulls_elsewhere(spark):
    rows = [(1, None, [1, None]), (1, None, [1, None]), (None, 1, [1, None]), (1, None, [None, 1]), (1, None, [1]), (1, None, None)]
    table = spark.createDataFrame(rows, "a int, b int, c array<int>")
    assert [tuple(r) for r in quality.duplicate_rows({"t": table, "none": table.limit(0)}).collect()] == [("t", 6, 5, 1), ("none", 0, 0, 0)]
    assert {tuple(r) for r in quality.duplicate_keys(table, ("a",)).collect()} == {(1, 5, 4)}


def test_a_stopped_write_is_completed_and_a_complete_one_left_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    path = f"{tmp_path}/table"
    rows.where("id = 1").limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    for _ in range(2):
        sinks.complete_table(rows, path)
        assert sorted((r.id, r.name) for r in spark.read.parquet(path).collect() if r.name) == [(1, "a"), (1, "a"), (3, "c")]
        assert spark.read.parquet(path).count() == 4


@pytest.mark.parametrize("size", [1, 2, 7, 30_000])
def test_percentiles_equal_numpy(spark, size):
    rng = np.random.default_rng(size)
    columns = {"skewed": np.where(rng.random(size) < 0.4, 0.0, rng.lognormal(size=size).round(2)), "normal": rng.normal(size=size), "same": np.ones(size)}
    rows = spark.createDataFrame(pd.DataFrame([(k, float(v)) for k, c in columns.items() for v in c], columns=["name", "v"]))
    rows = rows.unionByName(spark.createDataFrame([("skewed", None), ("none", None)], rows.schema))
    shares = [0.0, 0.25, 0.5, 0.95, 0.999, 1.0]
    found = {r.name: r.q for r in quality.exact_percentiles(rows, shares).collect()}
    assert found.keys() == columns.keys()
    for k, c in columns.items():
        assert found[k] == pytest.approx(np.percentile(c, [100 * s for s in shares]).tolist(), rel=1e-12)


def test_numeric_summary_by_hand(spark):
    fact = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None), (None, None)], "a double, b double")
    found = {r.column_name: tuple(r)[1:] for r in quality.numeric_summary(fact, ["a", "b"]).collect()}
    assert found["a"] == (3, pytest.approx(7 / 3), pytest.approx(1.5275252), 1.0, 1.5, 2.0, 3.0, 4.0)
    assert found["b"] == (0, *[None] * 7)


def test_values_are_counted_before_they_are_held_against_each_bracket(spark):
    values = spark.range(100).selectExpr("'a' as name", "cast(id as double) as v")
    plan = quality.exact_percentiles(values, [0.25, 0.5])._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Generate inline") :]
    assert below.index("Aggregate") < below.index("Range")
