"""Retail jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with their declared schemas, composes the
operators, and returns the result DataFrame. Jobs that publish tables write
them under a fresh run folder in the shared workspace and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators import analytics, features, forecast, quality, recovery, replenishment, warehouse
from shelfsight.plans import dashboard, demand_model, panel_tables
from shelfsight.sources import sinks
from shelfsight.sources.published import Publication, input_version
from shelfsight.sources.tables import read_as_stored, read_table
from shelfsight.sources.workspace import new_run_dir


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_train")


def raw_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_eval")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published daily sales fact."""
    return panel_tables.fact_of(panel_tables.star_schema(spark, data_dir))


def dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The published fact, stores and products."""
    star = panel_tables.star_schema(spark, data_dir)
    return panel_tables.fact_of(star), star.table(panel_tables.STORES), star.table(panel_tables.PRODUCTS)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published features."""
    return panel_tables.feature_tables(spark, data_dir).table("feature_table").select(*features.FEATURE_COLUMNS)


def recs_internal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published recommendations, with the exact totals behind them."""
    return dashboard.published(spark, data_dir).table(dashboard.DETAILS)


# Loading and the star schema


def retail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw train and eval tables published in place of the last load, and reconciled against what was read."""
    raw = {source: read_table(spark, data_dir, f"retail_{source}") for source in ("train", "eval")}

    def write(folder: str) -> None:
        for source, rows in raw.items():
            path = sinks.save_table(warehouse.typed_panel(rows), f"{folder}/raw_{source}")
            sinks.require_same_count(rows, spark.read.parquet(path), f"raw {source}")

    Publication(spark, "raw_panels", data_dir).replace(input_version(spark, data_dir, ["retail_train", "retail_eval"]), write)
    return warehouse.load_report(raw["train"], "train").unionByName(warehouse.load_report(raw["eval"], "eval"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact, dimensions and quarantine published; returns the fact as written."""
    return panel_tables.fact_of(panel_tables.build_star_schema(spark, data_dir))


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw train rows kept out of the fact, with the reason."""
    return panel_tables.star_schema(spark, data_dir).table(panel_tables.QUARANTINE).drop("delivery")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions(spark, data_dir)[1]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions(spark, data_dir)[2]


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_preview(fact(spark, data_dir))


def stores_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.stores_per_city(dimensions(spark, data_dir)[1])


# Profiling and quality

RETAIL_AND_BASKET = [
    "retail_train",
    "retail_eval",
    "departments",
    "aisles",
    "products",
    "basket_orders",
    "order_products_prior",
    "order_products_train",
    "stock_update_forms",
    "decision_forms",
    "alert_action_forms",
]


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_inventory({t: read_as_stored(spark, data_dir, t) for t in RETAIL_AND_BASKET})


def compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.compare_tables(read_as_stored(spark, data_dir, "retail_train"), read_as_stored(spark, data_dir, "retail_eval"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["retail_train", "basket_orders", "stock_update_forms"]
    return quality.null_profile({t: read_table(spark, data_dir, t) for t in names})


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [
        "retail_train",
        "retail_eval",
        "basket_orders",
        "order_products_prior",
        "order_products_train",
        "products",
        "stock_update_forms",
        "decision_forms",
        "alert_action_forms",
    ]
    return quality.duplicate_rows({t: read_table(spark, data_dir, t) for t in names})


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(raw_train(spark, data_dir))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.entity_counts(raw_train(spark, data_dir), "train").unionByName(
        quality.entity_counts(raw_eval(spark, data_dir), "eval")
    )


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_profile(raw_train(spark, data_dir), "train").unionByName(
        quality.date_profile(raw_eval(spark, data_dir), "eval")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_summary(fact(spark, data_dir))


def sales_sign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_sign_profile(fact(spark, data_dir))


def array_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.array_length_check(raw_train(spark, data_dir))


def array_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.array_domain_check(raw_train(spark, data_dir))


def business_hours_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.business_hours_check(raw_train(spark, data_dir))


def hourly_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hourly_sum_check(raw_train(spark, data_dir))


def stockout_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stockout_hours_profile(fact(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dependency_violations(raw_train(spark, data_dir).unionByName(raw_eval(spark, data_dir)))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_coverage(fact(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    f, stores, products = dimensions(spark, data_dir)
    train, ev = raw_train(spark, data_dir), raw_eval(spark, data_dir)
    t = {n: read_table(spark, data_dir, n) for n in ("products", "aisles", "departments", "basket_orders")}
    prior = read_table(spark, data_dir, "order_products_prior")
    lines = read_table(spark, data_dir, "order_products_train")
    return quality.orphan_rows(
        {
            "eval_store": (ev, stores, "store_id"),
            "eval_product": (ev, products, "product_id"),
            "train_store": (train, stores, "store_id"),
            "train_product": (train, products, "product_id"),
            "prior_order": (prior, t["basket_orders"], "order_id"),
            "train_order": (lines, t["basket_orders"], "order_id"),
            "prior_product": (prior, t["products"], "product_id"),
            "train_product_line": (lines, t["products"], "product_id"),
            "product_aisle": (t["products"], t["aisles"], "aisle_id"),
            "product_department": (t["products"], t["departments"], "department_id"),
        }
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_violations(
        fact(spark, data_dir),
        read_table(spark, data_dir, "basket_orders"),
        [read_table(spark, data_dir, "order_products_prior"), read_table(spark, data_dir, "order_products_train")],
    )


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_outliers(fact(spark, data_dir))


def approx_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_sales_percentiles(fact(spark, data_dir))


def discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.discount_profile(fact(spark, data_dir))


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_profile(fact(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "stockout_flag",
        "holiday_flag",
        "activity_flag",
        "is_weekend",
        "rain_category",
        "temperature_category",
        "humidity_level",
    ]
    feats = quality.value_counts(feature_rows(spark, data_dir).select(*cols), cols)
    orders = quality.value_counts(read_table(spark, data_dir, "basket_orders"), ["eval_set"])
    return feats.unionByName(orders)


def stockout_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stockout_vs_sales(fact(spark, data_dir))


def holdout_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.holdout_consistency(raw_train(spark, data_dir), raw_eval(spark, data_dir))


def retail_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retail_quality_scorecard(raw_train(spark, data_dir))


# Descriptive analytics


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.overall_kpis(fact(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_trend(fact(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.store_performance(fact(spark, data_dir)).orderBy(F.desc("total_sales"), "store_id")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_performance(fact(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, products = dimensions(spark, data_dir)
    return analytics.category_performance(rows, products, how="left")


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.discount_impact(fact(spark, data_dir))


def flag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flag_impact(fact(spark, data_dir))


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rain_impact(fact(spark, data_dir))


def temperature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.temperature_impact(fact(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weather_correlation(fact(spark, data_dir))


def stockout_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stockout_by_weekday(fact(spark, data_dir))


def stockout_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stockout_by_holiday(fact(spark, data_dir))


def stockout_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stockout_severity(fact(spark, data_dir))


def demand_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.demand_quintiles(fact(spark, data_dir))


def demand_stockout_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.demand_stockout_correlation(fact(spark, data_dir))


def risk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.risk_candidates(fact(spark, data_dir))


def demand_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact row the sales lost to stockouts and the demand with them, written as a table."""
    f = warehouse.fact_daily_sales(raw_train(spark, data_dir), cluster_by_series=True, keep=tuple(warehouse.ARRAYS))
    return _published(spark, recovery.recovered_demand(f), "demand_recovery")


# Features and forecasting


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table published in key order, with its coverage; returns the table."""
    return panel_tables.build_features(spark, data_dir).table("feature_table").select(*features.FEATURE_COLUMNS)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_tables.feature_tables(spark, data_dir).table("coverage")


def time_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_split_report(feature_rows(spark, data_dir))


def demand_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse the stored fit), write importances and test metrics; returns the metrics."""
    path = demand_model.trained(spark, data_dir)
    model = demand_model.model_of(path)
    train, test = features.time_split(feature_rows(spark, data_dir))
    m = forecast.forecast_metrics(forecast.predict_demand(model, test))
    result = spark.read.parquet(f"{path}/training").crossJoin(m).select(
        "train_rows", F.col("rows").alias("test_rows"), "mae", "rmse", "r2", "mape_pct"
    )
    out = new_run_dir(spark, "forecast_training")
    sinks.save_table(forecast.feature_importance(model), f"{out}/feature_importance")
    sinks.save_table(result.crossJoin(forecast.mean_baseline_metrics(train, test)), f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").select(*result.columns)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.feature_importance(demand_model.model_of(demand_model.trained(spark, data_dir)))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the model in service; predictions written and exported as CSV."""
    model = demand_model.model_of(demand_model.serving(spark, data_dir))
    _, test = features.time_split(feature_rows(spark, data_dir))
    out = new_run_dir(spark, "forecast_scoring")
    written = spark.read.parquet(sinks.save_table(forecast.predict_demand(model, test), f"{out}/predictions"))
    sinks.export_csv(written.select(*forecast.PREDICTION_COLUMNS), f"{out}/predictions_csv")
    return written


def forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select(*forecast.PREDICTION_COLUMNS)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_metrics(recs_internal(spark, data_dir))


def replenishment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exported(spark, data_dir, "replenishment_recommendations")


# Replenishment rollups and lookups


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    sinks.save_table(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def _exported(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A published table, also exported as CSV."""
    rows = dashboard.published(spark, data_dir).table(name)
    sinks.export_csv(rows, f"{new_run_dir(spark, name)}/csv")
    return rows


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.published(spark, data_dir).table("business_kpis")


def store_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.published(spark, data_dir).table("store_recommendations")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.published(spark, data_dir).table("product_recommendations")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.published(spark, data_dir).table("category_summary")


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exported(spark, data_dir, "top_recommendations")


def urgent_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.urgent_actions(recs_internal(spark, data_dir))


def store_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.store_leaderboard(store_recommendations(spark, data_dir))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven leaderboards of stores, products, categories and series in one table."""
    run = dashboard.published(spark, data_dir)
    _, test = features.time_split(feature_rows(spark, data_dir))
    return replenishment.leaderboards(*[run.table(n) for n in ("store_recommendations", "product_recommendations", "category_summary")], test)


def status_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stores and products each status tier has."""
    return replenishment.status_tiers(store_status(spark, data_dir), product_status(spark, data_dir))


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from the trained forest's predictions, written with their CSV export, KPIs and rollups."""
    scored = _scored(spark, data_dir)
    _, _, products = dimensions(spark, data_dir)
    recs = forecast.recommendations(scored, products, how="left").select(*forecast.RECS_COLUMNS)
    recs = _published(spark, recs, "model_recommendations")
    sinks.export_csv(recs, new_run_dir(spark, "model_recommendations_csv"))
    by_product = _published(spark, replenishment.product_recommendations(recs), "model_product_recommendations")
    _published(spark, replenishment.business_kpis(recs), "model_business_kpis")
    _published(spark, replenishment.store_recommendations(recs), "model_store_recommendations")
    _published(spark, replenishment.category_summary(by_product), "model_category_summary")
    return recs


def search_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.search_recommendations(recs_internal(spark, data_dir))


def risk_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.risk_summary_counts(recs_internal(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.series_forecast(recs_internal(spark, data_dir))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.forecast_trend(recs_internal(spark, data_dir))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.store_status(store_recommendations(spark, data_dir))


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.product_status(product_recommendations(spark, data_dir))


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.search_products(product_status(spark, data_dir), keyword="berries")


def store_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.store_top_products(recs_internal(spark, data_dir))


def demand_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.demand_diagnostics(recs_internal(spark, data_dir))


def focus_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.focus_recommendation(recs_internal(spark, data_dir))


def daily_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.daily_alert_digest(recs_internal(spark, data_dir))
