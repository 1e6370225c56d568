"""Basket jobs: each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators import basket, quality
from shelfsight.plans import retail_jobs
from shelfsight.sources import sinks
from shelfsight.sources.published import Publication, Run, input_version
from shelfsight.sources.tables import BASKET_TABLES, read_basket_tables, read_table, table_path
from shelfsight.sources.workspace import new_run_dir, source_key, workspace_dir

FIRST_KEYS = {"departments": ["department_id"], "aisles": ["aisle_id"], "products": ["product_id"], "basket_orders": ["order_id"]}
LINE_TABLES = ("order_products_prior", "order_products_train")


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six basket tables, with the two line tables as loaded (one row per order and product)."""
    t = read_basket_tables(spark, data_dir)
    for name in LINE_TABLES:
        t[name] = basket.loaded_lines(t[name])
    return t


def behavior(spark: SparkSession, data_dir: str, t: dict[str, DataFrame] | None = None) -> DataFrame:
    t = t or tables(spark, data_dir)
    return basket.reorder_behavior(
        t["order_products_prior"], t["order_products_train"], t["basket_orders"], t["products"], t["aisles"], t["departments"]
    )


def _mine(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Transactions of the heavy users, their frequent itemsets and the rules between them."""
    t = tables(spark, data_dir)
    b = behavior(spark, data_dir, t)
    tx = basket.basket_transactions(t["order_products_prior"], t["basket_orders"], b)
    tx = spark.read.parquet(sinks.save_table(tx, f"{folder}/transactions"))
    itemsets = spark.read.parquet(sinks.save_table(basket.frequent_itemsets(tx), f"{folder}/frequent_itemsets"))
    sinks.save_table(basket.association_rules(itemsets, tx.count()), f"{folder}/rules")


def build_rules(spark: SparkSession, data_dir: str) -> Run:
    """Mine the baskets and publish the tables in place of those of the last run."""
    place = Publication(spark, "market_basket", data_dir)
    return place.replace(input_version(spark, data_dir, list(BASKET_TABLES)), lambda folder: _mine(spark, data_dir, folder))


def mined(spark: SparkSession, data_dir: str) -> Run:
    """The published itemsets and rules, mined if there are none for this version of the baskets."""
    found = Publication(spark, "market_basket", data_dir).of_version(input_version(spark, data_dir, list(BASKET_TABLES)))
    return found or build_rules(spark, data_dir)


def basket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all six inputs exist, load them in dependency order, write them and reconcile.

    The loaded tables last: a run after a stop keeps what is there and appends
    what is missing. Inputs that have changed are loaded anew beside the old ones.
    """
    raw = read_basket_tables(spark, data_dir)
    version = source_key(sinks.input_fingerprint(spark, [table_path(data_dir, name) for name in BASKET_TABLES]))
    out = f"{workspace_dir(spark)}/shelfsight/tables/baskets/{version}"
    reports = []
    for name in BASKET_TABLES:
        df = basket.loaded_lines(raw[name]) if name in LINE_TABLES else raw[name]
        sinks.complete_table(df, f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        keys = basket.LINE_KEY if name in LINE_TABLES else FIRST_KEYS[name]
        reports.append(basket.ingest_report(name, raw[name], written, keys))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def basket_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_basket_tables(spark, data_dir)
    return quality.basket_quality_scorecard(
        t["departments"], t["aisles"], t["products"], t["basket_orders"], t["order_products_prior"], t["order_products_train"]
    )


def basket_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_basket_tables(spark, data_dir)
    return basket.basket_catalog(t["products"], t["aisles"], t["departments"])


def reorder_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "reorder_behavior")
    sinks.save_table(behavior(spark, data_dir), f"{out}/behavior")
    return spark.read.parquet(f"{out}/behavior")


def reorder_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.reorder_signal_summary(behavior(spark, data_dir))


def top_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.top_purchased(behavior(spark, data_dir))


def top_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.top_reordered(behavior(spark, data_dir))


def basket_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.basket_group_summary(behavior(spark, data_dir))


def market_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rules(spark, data_dir).table("rules")


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mined rules tried on the users' latest orders, which the mining leaves out."""
    t = tables(spark, data_dir)
    held_out = t["basket_orders"].filter(F.col("eval_set") == "train")
    out = new_run_dir(spark, "rule_validation")
    sinks.save_table(basket.name_baskets(t["order_products_train"], held_out, behavior(spark, data_dir, t)), f"{out}/baskets")
    return basket.validate_rules(mined(spark, data_dir).table("rules"), spark.read.parquet(f"{out}/baskets"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mined(spark, data_dir).table("frequent_itemsets")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.product_affinity(mined(spark, data_dir).table("rules"), read_table(spark, data_dir, "products"))


def search_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.search_rules(mined(spark, data_dir).table("rules"))


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.cross_sell(mined(spark, data_dir).table("rules"))


def department_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.department_signals(behavior(spark, data_dir))


def unified(spark: SparkSession, data_dir: str) -> DataFrame:
    product_recs = retail_jobs.product_recommendations(spark, data_dir)
    return basket.unified_intelligence(product_recs, basket.department_signals(behavior(spark, data_dir)))


def unified_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified view, also published as the temporary view ``unified_intelligence``."""
    view = unified(spark, data_dir)
    view.createOrReplaceTempView("unified_intelligence")
    return spark.table("unified_intelligence")


def search_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.search_unified(unified(spark, data_dir))


def report_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.report_measures(behavior(spark, data_dir), mined(spark, data_dir).table("rules"), unified(spark, data_dir))


def basket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return basket.basket_kpis(t["products"], t["basket_orders"], t["order_products_prior"], mined(spark, data_dir).table("rules"))
