"""Published tables are replaced whole, lookups read them, and a refreshed model serves if it is better."""

import pytest

from shelfsight.operators import features, forecast, replenishment, warehouse
from shelfsight.plans import dashboard, retail_jobs
from shelfsight.sources.published import Publication
from shelfsight.sources.tables import read_table


def _recommendations(raw):
    fact = warehouse.fact_daily_sales(raw)
    _, test = features.time_split(features.feature_table(fact, keep_frame_totals=True))
    return forecast.recommendations(forecast.rolling_mean_predictions(test), warehouse.dim_product(raw, fact), how="left")


def test_a_stopped_run_is_never_found(spark, tmp_path):
    place = Publication(spark, "trial", str(tmp_path))
    write = lambda n: lambda folder: spark.range(n).write.parquet(f"{folder}/numbers")
    assert place.latest() is None
    place.replace("a", write(3))

    def stopped(folder):
        write(5)(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        place.replace("b", stopped)
    assert (place.latest().version, place.latest().table("numbers").count()) == ("a", 3)
    assert place.current("a", write(9)).table("numbers").count() == 3
    assert place.current("b", write(4)).table("numbers").count() == 4
    assert [r.number for r in place.runs()] == [1, 2] and place.of_version("a").number == 1


def test_dashboard_tables_follow_the_panel(spark, small_dir):
    got = {(r.run, r.table_name): (r.rows, r.replaced) for r in dashboard.dashboard_refresh(spark, small_dir).collect()}
    train = read_table(spark, small_dir, "retail_train")
    first, both = (_recommendations(raw) for raw in (train, train.unionByName(read_table(spark, small_dir, "retail_eval"))))
    for run, recs in ((1, first), (2, both), (3, both)):
        products = replenishment.product_recommendations(recs)
        rows = [recs, replenishment.business_kpis(recs), replenishment.store_recommendations(recs), products,
                replenishment.category_summary(products), replenishment.top_recommendations(recs)]
        assert [got[run, t] for t in dashboard.TABLES] == [(r.count(), run < 3) for r in rows]


def test_lookups_read_published_tables_only(spark, small_dir):
    for job in (retail_jobs.recs_internal, retail_jobs.store_status, retail_jobs.overall_kpis, retail_jobs.product_status):
        files = job(spark, small_dir).inputFiles()
        assert files and all("/published/" in f for f in files)
