"""The recommendations and their rollups, published together for lookups.

They are computed when the panel has changed and read otherwise, so a lookup
costs as much as the small table it needs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators import features, forecast, replenishment
from shelfsight.plans import panel_tables
from shelfsight.sources import sinks
from shelfsight.sources.published import Publication, Run

#: Recommendations with the exact totals behind their rounded numbers, from which rollups and lookups are made.
DETAILS = "recommendation_details"
TABLES = [
    "replenishment_recommendations",
    "business_kpis",
    "store_recommendations",
    "product_recommendations",
    "category_summary",
    "top_recommendations",
]


def recommendations_of(star: Run, known: Run) -> DataFrame:
    """Recommendations from the rolling-mean forecast over a published panel."""
    _, test = features.time_split(known.table("feature_table"))
    products = star.table(panel_tables.PRODUCTS)
    return forecast.recommendations(forecast.rolling_mean_predictions(test), products, how="left")


def write_tables(details: DataFrame, folder: str) -> None:
    spark = details.sparkSession
    details = spark.read.parquet(sinks.save_table(details, f"{folder}/{DETAILS}"))
    products = replenishment.product_recommendations(details)
    products = spark.read.parquet(sinks.save_table(products, f"{folder}/product_recommendations"))
    tables = {
        "replenishment_recommendations": details.select(*forecast.RECS_COLUMNS),
        "business_kpis": replenishment.business_kpis(details),
        "store_recommendations": replenishment.store_recommendations(details),
        "category_summary": replenishment.category_summary(products),
        "top_recommendations": replenishment.top_recommendations(details),
    }
    for name, rows in tables.items():
        sinks.save_table(rows, f"{folder}/{name}")


def published(spark: SparkSession, data_dir: str) -> Run:
    """The tables of the first delivery's panel, made if there are none for this version of it."""
    place = Publication(spark, "recommendations", data_dir)
    known = panel_tables.feature_tables(spark, data_dir)
    found = place.of_version(known.version)
    star = lambda: panel_tables.star_schema(spark, data_dir)
    return found or place.replace(known.version, lambda folder: write_tables(recommendations_of(star(), known), folder))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three runs at a new place, the second after the later delivery: what readers find and what was replaced."""
    first = (panel_tables.star_schema(spark, data_dir), panel_tables.feature_tables(spark, data_dir))
    extended = panel_tables.extended_panel(spark, data_dir)
    place = Publication(spark, "dashboard", f"{data_dir}#{uuid.uuid4().hex}")
    counts = []
    for run, (star, known) in enumerate((first, extended, extended), 1):
        before = place.latest()
        now = place.current(known.version, lambda folder: write_tables(recommendations_of(star, known), folder))
        replaced = before is None or now.number != before.number
        for name in TABLES:
            rows = now.table(name).agg(F.count(F.lit(1)).alias("rows"))
            counts.append(rows.select(F.lit(run).alias("run"), F.lit(name).alias("table_name"), "rows", F.lit(replaced).alias("replaced")))
    return reduce(DataFrame.unionByName, counts)
