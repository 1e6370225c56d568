"""Descriptive sales and stockout analytics over the daily fact.

All measures are exact: sums stay in decimal, means divide the decimal sum
once, and shares are rounded from the exact integer ratio, so results do
not depend on partitioning or summation order. Every grouping is partial-
aggregated before its shuffle; the only global windows (tiles and percent
ranks) run on one row per product, never on the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.exprs import (
    decimal_sum,
    exact_mean,
    exact_pct,
    exact_ratio,
    iso_weekday,
    rain_band,
    safe_corr,
    temperature_band,
)
from shelfsight.operators.warehouse import HIERARCHY


def _rows() -> Column:
    return F.count(F.lit(1))


def core_measures(mean_name: str = "avg_sales_per_observation") -> list[Column]:
    """Sales total, mean, stockout hours, stockout rate and zero-sale rows of a group."""
    return [
        decimal_sum(F.sum("sale_amount")).alias("total_sales"),
        exact_mean(F.sum("sale_amount"), _rows()).alias(mean_name),
        F.sum("total_stockout_hours").cast("long").alias("total_stockout_hours"),
        exact_pct(F.count_if("stockout_flag"), _rows()).alias("stockout_rate_pct"),
        F.count_if(F.col("sale_amount") == 0).alias("zero_sales_observations"),
    ]


def series_summary(fact: DataFrame) -> DataFrame:
    """Rows, sales and stockouts of each store and product, from which coarser groups add up."""
    return fact.groupBy("store_id", "product_id").agg(
        _rows().alias("rows"),
        F.sum("sale_amount").alias("sales"),
        F.sum("total_stockout_hours").cast("long").alias("hours"),
        F.count_if("stockout_flag").alias("stockouts"),
        F.count_if(F.col("sale_amount") == 0).alias("zeros"),
    )


def summary_measures(mean_name: str = "avg_sales_per_observation") -> list[Column]:
    """``core_measures`` of a group of series summaries."""
    rows, sales = F.sum("rows"), F.sum("sales").cast("decimal(22,4)")
    return [
        decimal_sum(sales).alias("total_sales"),
        exact_mean(sales, rows).alias(mean_name),
        F.sum("hours").alias("total_stockout_hours"),
        exact_pct(F.sum("stockouts"), rows).alias("stockout_rate_pct"),
        F.coalesce(F.sum("zeros"), F.lit(0)).alias("zero_sales_observations"),
    ]


def overall_kpis(fact: DataFrame) -> DataFrame:
    """Headline figures; ids are counted on one row per store and product, never on the fact's rows."""
    series = series_summary(fact).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("observations"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        _rows().alias("store_product_pairs"),
        *summary_measures("average_daily_sales"),
    )
    days = fact.select("dt").distinct().agg(F.count("dt").alias("days"))
    first = ["observations", "stores", "products", "store_product_pairs"]
    return series.crossJoin(days).select(*first, "days", *[c for c in series.columns if c not in first])


def daily_trend(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dt").agg(
        _rows().alias("observations"),
        F.count_if("stockout_flag").alias("stockout_observations"),
        *core_measures(),
    )


def store_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_id").agg(
        _rows().alias("observations"),
        F.count_distinct("product_id").alias("products"),
        F.count_if("stockout_flag").alias("stockout_observations"),
        *core_measures(),
    )


def product_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        _rows().alias("observations"),
        F.count_distinct("store_id").alias("stores"),
        F.count_if("stockout_flag").alias("stockout_observations"),
        *core_measures(),
    )


LEVELS = {
    "management_group": "management_group_id",
    "first_category": "first_category_id",
    "second_category": "second_category_id",
    "third_category": "third_category_id",
}


def category_performance(fact: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Measures at all four hierarchy levels, each grouped by its own id.

    The fact is summed up per store and product first; these few rows are
    added up for each level.
    """
    joined = series_summary(fact).join(products.select("product_id", *HIERARCHY), "product_id", how)
    groups = [F.struct(F.lit(level).alias("level"), F.col(col).alias("category_id")) for level, col in LEVELS.items()]
    return joined.select("*", F.inline(F.array(*groups))).groupBy("level", "category_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("store_id").alias("stores"),
        F.sum("rows").alias("observations"),
        *summary_measures(),
    )


def _impact(fact: DataFrame, group: Column, name: str, with_zero: bool = True) -> DataFrame:
    aggs = [
        _rows().alias("observations"),
        exact_mean(F.sum("sale_amount"), _rows()).alias("avg_sales"),
        decimal_sum(F.sum("sale_amount")).alias("total_sales"),
    ]
    if with_zero:
        aggs.append(exact_pct(F.count_if(F.col("sale_amount") == 0), _rows()).alias("zero_sales_pct"))
    return fact.groupBy(group.alias(name)).agg(*aggs)


def discount_group(discount: Column) -> Column:
    return F.when(discount == 1, "No Discount").when(discount < 1, "Discount Applied").when(discount > 1, "Above 1")


def discount_impact(fact: DataFrame) -> DataFrame:
    return _impact(fact, discount_group(F.col("discount")), "discount_group")


def flag_impact(fact: DataFrame, flags: tuple[str, ...] = ("holiday_flag", "activity_flag")) -> DataFrame:
    """The impact measures per value of each flag, from one scan (flags unpivoted)."""
    long = fact.select(
        "sale_amount",
        F.explode(F.array(*[F.struct(F.lit(f).alias("flag_name"), F.col(f).alias("flag_value")) for f in flags])).alias(
            "x"
        ),
    ).select("sale_amount", "x.flag_name", "x.flag_value")
    return long.groupBy("flag_name", "flag_value").agg(
        _rows().alias("observations"),
        exact_mean(F.sum("sale_amount"), _rows()).alias("avg_sales"),
        decimal_sum(F.sum("sale_amount")).alias("total_sales"),
        exact_pct(F.count_if(F.col("sale_amount") == 0), _rows()).alias("zero_sales_pct"),
    )


def rain_impact(fact: DataFrame) -> DataFrame:
    return _impact(fact, rain_band(F.col("precpt")), "rain_band")


def temperature_impact(fact: DataFrame) -> DataFrame:
    return _impact(fact, temperature_band(F.col("avg_temperature")), "temperature_band", with_zero=False)


def weather_correlation(fact: DataFrame) -> DataFrame:
    measures = ["precpt", "avg_temperature", "avg_humidity", "avg_wind_level"]
    corr = fact.agg(*[F.round(safe_corr(F.col("sale_amount"), F.col(m)), 4).alias(m) for m in measures])
    return corr.unpivot([], measures, "measure", "correlation")


def _stockout_measures() -> list[Column]:
    return [
        _rows().alias("observations"),
        F.sum("total_stockout_hours").cast("long").alias("total_stockout_hours"),
        exact_mean(F.sum("total_stockout_hours"), _rows()).alias("avg_stockout_hours"),
        exact_pct(F.count_if("stockout_flag"), _rows()).alias("stockout_rate_pct"),
        exact_mean(F.sum("sale_amount"), _rows()).alias("avg_sales"),
    ]


def stockout_by_weekday(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        iso_weekday(F.col("dt")).alias("day_number"), F.date_format("dt", "EEEE").alias("day_name")
    ).agg(*_stockout_measures())


def stockout_by_holiday(fact: DataFrame) -> DataFrame:
    return fact.groupBy("holiday_flag").agg(*_stockout_measures())


def severity_band(hours: Column) -> Column:
    return (
        F.when(hours == 0, "No Stockout")
        .when(hours <= 6, "Low (1-6h)")
        .when(hours <= 12, "Medium (7-12h)")
        .when(hours <= 18, "High (13-18h)")
        .otherwise("Severe (19-24h)")
    )


def stockout_severity(fact: DataFrame) -> DataFrame:
    bands = fact.groupBy(severity_band(F.col("total_stockout_hours")).alias("severity")).agg(
        _rows().alias("observations"), exact_mean(F.sum("sale_amount"), _rows()).alias("avg_sales")
    )
    # Five rows at most: the share needs the grand total, a window over the band rows.
    total = F.sum("observations").over(Window.partitionBy())
    return bands.select("severity", "observations", exact_pct(F.col("observations"), total).alias("share_pct"), "avg_sales")


def product_demand(fact: DataFrame) -> DataFrame:
    """Per product: rows, decimal sales sum, stockout rows (one partial-aggregated shuffle)."""
    return fact.groupBy("product_id").agg(
        _rows().alias("observations"),
        F.sum("sale_amount").alias("sales_sum"),
        F.count_if("stockout_flag").alias("stockout_rows"),
        F.sum("total_stockout_hours").cast("long").alias("total_stockout_hours"),
        F.count_if(F.col("sale_amount") == 0).alias("zero_rows"),
    )


def demand_quintiles(fact: DataFrame, n: int = 5) -> DataFrame:
    per = product_demand(fact).select(
        "product_id",
        (F.col("sales_sum") / F.col("observations")).alias("avg_demand"),
        (F.col("stockout_rows") / F.col("observations")).alias("stockout_rate"),
    )
    # One row per product (bounded by the catalog), so a global tile window is safe.
    tiles = per.withColumn("demand_group", F.ntile(n).over(Window.orderBy("avg_demand", "product_id")))
    return tiles.groupBy("demand_group").agg(
        _rows().alias("products"),
        F.round(F.avg("avg_demand"), 4).cast("double").alias("avg_demand"),
        F.round(100 * F.avg(F.col("stockout_rate").cast("double")), 2).alias("avg_stockout_rate_pct"),
    )


def demand_stockout_correlation(fact: DataFrame) -> DataFrame:
    per = product_demand(fact).select(
        (F.col("sales_sum") / F.col("observations")).cast("double").alias("avg_demand"),
        (F.col("stockout_rows") / F.col("observations")).alias("stockout_rate"),
    )
    return per.agg(
        _rows().alias("products"),
        F.round(safe_corr(F.col("avg_demand"), F.col("stockout_rate")), 4).alias("correlation"),
    )


def risk_candidates(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k products most needing replenishment attention by a weighted percent-rank score.

    Ranks use the rounded metrics, as reported; ties share the lower rank.
    """
    per = product_demand(fact).select(
        "product_id",
        "observations",
        exact_mean(F.col("sales_sum"), F.col("observations")).alias("avg_daily_demand"),
        exact_pct(F.col("stockout_rows"), F.col("observations")).alias("stockout_rate_pct"),
        decimal_sum(F.col("sales_sum")).alias("total_sales"),
        "total_stockout_hours",
        exact_pct(F.col("zero_rows"), F.col("observations")).alias("zero_sales_pct"),
    )

    # Percent rank = (rank - 1) / (n - 1), so the weighted score is the exact ratio
    # (2 (r1 - 1) + 2 (r2 - 1) + (r3 - 1)) / (5 (n - 1)), rounded from integers.
    everyone = Window.partitionBy()

    def r(c: str) -> Column:
        return F.rank().over(Window.orderBy(c)) - 1

    n = F.count(F.lit(1)).over(everyone)
    num = 2 * r("avg_daily_demand") + 2 * r("stockout_rate_pct") + r("total_sales")
    den = 5 * (n - 1)
    scored = per.withColumn(
        "replenishment_risk_score", F.when(n > 1, exact_ratio(num, den, 4)).otherwise(F.lit(0.0))
    )
    return scored.orderBy(F.desc("replenishment_risk_score"), "product_id").limit(k)
