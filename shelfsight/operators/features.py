"""Per-series time features and the next-day target.

All window columns share one window specification (series key, ordered by
day), so the fact is shuffled once on the series key and sorted once; lags
and frames count rows, which equals days on a gap-free series. A series is
one store and product, so no partition holds more than one series' days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.exprs import exact_pct, humidity_level, iso_weekday, rain_band, temperature_band
from shelfsight.operators.warehouse import FACT_COLUMNS



def series_window():
    """Rows of one store-product series in day order."""
    return Window.partitionBy("store_id", "product_id").orderBy("dt")

LAGS = (1, 3, 7)

FEATURE_COLUMNS = [
    *FACT_COLUMNS,
    "day_of_week",
    "week_of_year",
    "month",
    "is_weekend",
    "lag_1_sales",
    "lag_3_sales",
    "lag_7_sales",
    "rolling_3_mean",
    "rolling_7_mean",
    "rolling_7_std",
    "lag_1_stockout",
    "rolling_7_stockout_hours",
    "rolling_7_stockout_days",
    "rain_category",
    "temperature_category",
    "humidity_level",
    "target_next_day_sales",
]

# Exact frame totals kept for downstream quantities (7 x mean without rounding drift).
FRAME_COLUMNS = ["rolling_7_sum", "rolling_7_rows"]


def calendar_features(dt: Column) -> list[Column]:
    dow = iso_weekday(dt)
    return [
        dow.alias("day_of_week"),
        F.weekofyear(dt).alias("week_of_year"),
        F.month(dt).alias("month"),
        (dow >= 6).alias("is_weekend"),
    ]


def feature_table(fact: DataFrame, keep_frame_totals: bool = False) -> DataFrame:
    """Every fact row with calendar, lag, rolling, stockout, weather-band and target columns."""
    w = series_window()
    w3 = w.rowsBetween(-2, 0)
    w7 = w.rowsBetween(-6, 0)
    sale = F.col("sale_amount")
    sum7 = F.sum(sale).over(w7)
    rows7 = F.count(sale).over(w7)
    cols = [
        *[F.col(c) for c in FACT_COLUMNS],
        *calendar_features(F.col("dt")),
        *[F.lag(sale, n).over(w).alias(f"lag_{n}_sales") for n in LAGS],
        (F.sum(sale).over(w3).cast("double") / F.count(sale).over(w3)).alias("rolling_3_mean"),
        (sum7.cast("double") / rows7).alias("rolling_7_mean"),
        F.stddev_pop(sale.cast("double")).over(w7).alias("rolling_7_std"),
        F.lag("stockout_flag", 1).over(w).alias("lag_1_stockout"),
        F.sum("total_stockout_hours").over(w7).cast("long").alias("rolling_7_stockout_hours"),
        F.sum(F.col("stockout_flag").cast("int")).over(w7).cast("int").alias("rolling_7_stockout_days"),
        rain_band(F.col("precpt")).alias("rain_category"),
        temperature_band(F.col("avg_temperature")).alias("temperature_category"),
        humidity_level(F.col("avg_humidity")).alias("humidity_level"),
        F.lead(sale, 1).over(w).alias("target_next_day_sales"),
    ]
    if keep_frame_totals:
        cols += [sum7.alias("rolling_7_sum"), rows7.cast("int").alias("rolling_7_rows"), F.lead("dt", 1).over(w).alias("target_day")]
    return fact.select(*cols)


def with_target_day(rows: DataFrame) -> DataFrame:
    """Feature rows with ``target_day``, the day that their target is the sales of; NULL on a series' last row.

    Stored features have it already.
    """
    return rows if "target_day" in rows.columns else rows.withColumn("target_day", F.lead("dt", 1).over(series_window()))


def feature_coverage(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows, series, and per feature its non-NULL count and share (one aggregation pass)."""
    cols = cols or [c for c in FEATURE_COLUMNS if c not in FACT_COLUMNS]
    counts = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("store_id", "product_id")).alias("series"),
        *[F.count(c).alias(c) for c in cols],
    )
    long = counts.unpivot(["rows", "series"], cols, "feature", "non_null")
    return long.select("feature", "non_null", "rows", "series", exact_pct(F.col("non_null"), F.col("rows")).alias("non_null_pct"))


def split_filter(dt: Column, start: str | None, end: str) -> Column:
    cond = dt <= F.lit(end).cast("date")
    if start is not None:
        cond = cond & (dt >= F.lit(start).cast("date"))
    return cond


TRAIN_END = "2024-06-18"
TEST_START = "2024-06-19"
TEST_END = "2024-06-24"


def time_split(
    features: DataFrame, train_end: str = TRAIN_END, test_start: str = TEST_START, test_end: str = TEST_END
) -> tuple[DataFrame, DataFrame]:
    """Train and test rows by date, after the window features; rows without a target drop."""
    labelled = features.filter(F.col("target_next_day_sales").isNotNull())
    train = labelled.filter(split_filter(F.col("dt"), None, train_end))
    test = labelled.filter(split_filter(F.col("dt"), test_start, test_end))
    return train, test


def time_split_report(
    features: DataFrame, train_end: str = TRAIN_END, test_start: str = TEST_START, test_end: str = TEST_END
) -> DataFrame:
    """Sizes, spans, series and shares of the two splits, from one pass over the features."""
    labelled = features.filter(F.col("target_next_day_sales").isNotNull())
    split = F.when(split_filter(F.col("dt"), None, train_end), "train").when(
        split_filter(F.col("dt"), test_start, test_end), "test"
    )
    per = (
        labelled.select(split.alias("split"), "dt", "store_id", "product_id")
        .filter(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("dt").alias("min_dt"),
            F.max("dt").alias("max_dt"),
            F.count_distinct(F.struct("store_id", "product_id")).alias("series"),
        )
    )
    total = F.sum("rows").over(Window.partitionBy())
    return per.select("split", "rows", "min_dt", "max_dt", "series", exact_pct(F.col("rows"), total).alias("share_pct"))


def stockout_risk(days: Column, mean7: Column) -> Column:
    """HIGH when out of stock 5+ of the last 7 days with demand >= 1.5; MEDIUM on 3+ days or demand >= 1."""
    return F.when((days >= 5) & (mean7 >= 1.5), "HIGH").when((days >= 3) | (mean7 >= 1.0), "MEDIUM").otherwise("LOW")
