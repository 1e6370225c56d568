"""Typed raw panels, the star schema and the load reconciliation.

The raw panel is one row per store, product and day as delivered. The fact
keeps one row per key ``(store_id, product_id, dt)``: exact repeats collapse,
a late correction with a larger amount wins, and keys that stay ambiguous or
rows with missing values go to a quarantine table with their reason.

Every step is one shuffle on the series key at most; dimensions are small
aggregates of the raw panel and are broadcast where they are joined.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.exprs import parse_panel_date

KEY = ["store_id", "product_id", "dt"]
SERIES = ["store_id", "product_id"]
HIERARCHY = ["management_group_id", "first_category_id", "second_category_id", "third_category_id"]
WEATHER = ["precpt", "avg_temperature", "avg_humidity", "avg_wind_level"]
ARRAYS = ["hours_sale", "hours_stock_status"]

# Columns that must be present for a row to enter the fact.
FACT_REQUIRED = [
    "store_id",
    "product_id",
    "dt",
    "sale_amount",
    "stock_hour6_22_cnt",
    "discount",
    "holiday_flag",
    "activity_flag",
    *WEATHER,
]

FACT_COLUMNS = [
    "store_id",
    "product_id",
    "dt",
    "sale_amount",
    "stock_hour6_22_cnt",
    "total_stockout_hours",
    "stockout_flag",
    "discount",
    "holiday_flag",
    "activity_flag",
    *WEATHER,
]


def stockout_hours(status: Column) -> Column:
    """Hours flagged 1 (out of stock) in the 24-slot status array; a NULL array gives 0.

    Counted as the size minus the size without the 1s, which stays in
    generated code (no per-element lambda).
    """
    return F.coalesce(F.size(status) - F.size(F.array_remove(status, 1)), F.lit(0)).cast("int")


def typed_panel(raw: DataFrame) -> DataFrame:
    """The raw panel with dates parsed and amounts as exact decimals; every row kept."""
    return raw.select(
        "city_id",
        "store_id",
        *HIERARCHY,
        "product_id",
        parse_panel_date(F.col("dt")).alias("dt"),
        F.col("sale_amount").try_cast(AMOUNT).alias("sale_amount"),
        "hours_sale",
        "stock_hour6_22_cnt",
        "hours_stock_status",
        F.col("discount").try_cast("decimal(8,4)").alias("discount"),
        "holiday_flag",
        "activity_flag",
        *[F.col(c).try_cast("decimal(10,4)").alias(c) for c in WEATHER],
    )


def load_report(raw: DataFrame, source: str) -> DataFrame:
    """One reconciliation row for a raw panel: rows, bad and missing dates, bad arrays, span, ids."""
    parsed = parse_panel_date(F.col("dt"))
    bad_array = F.lit(False)
    for a in ARRAYS:
        bad_array = bad_array | F.col(a).isNull() | (F.size(a) != 24)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dt").isNotNull() & parsed.isNull()).alias("bad_dates"),
        F.count_if(F.col("dt").isNull()).alias("null_dates"),
        F.count_if(bad_array).alias("bad_arrays"),
        F.min(parsed).alias("min_dt"),
        F.max(parsed).alias("max_dt"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
    ).select(F.lit(source).alias("source"), "*")


RAW_COLUMNS = [
    "city_id",
    "store_id",
    *HIERARCHY,
    "product_id",
    "dt",
    "sale_amount",
    "hours_sale",
    "stock_hour6_22_cnt",
    "hours_stock_status",
    "discount",
    "holiday_flag",
    "activity_flag",
    *WEATHER,
]


def row_fingerprint(cols: list[str]) -> Column:
    """A 64-bit fingerprint of a whole raw row, arrays included.

    Equal rows always share it; two distinct rows of the same key collide
    with probability about 2^-64, so it stands in for whole-row equality
    without shipping the hourly arrays through the shuffle.
    """
    return F.xxhash64(*cols)


AMOUNT = "decimal(12,4)"
FACT_DECIMALS = {"sale_amount": AMOUNT, "discount": "decimal(8,4)", **dict.fromkeys(WEATHER, "decimal(10,4)")}


def _fits(column: str, stored: str) -> Column:
    """Whether the fact's decimal type holds a number that is stored as ``stored``.

    Doubles are compared with the type's limit, the first number that rounds up
    to too many digits; a cast would write every one of them out as text.
    """
    if stored != "double":
        return F.col(column).try_cast(FACT_DECIMALS[column]).isNotNull()
    precision, scale = map(int, FACT_DECIMALS[column][len("decimal(") : -1].split(","))
    limit = float(f"{10 ** (precision - scale) - 1}.{'9' * scale}5")
    return F.col(column).isNotNull() & (F.abs(column) < limit)


def _candidates(raw: DataFrame) -> tuple[DataFrame, Column]:
    """Raw rows with the parsed date, and whether they hold all that the fact needs."""
    parsed = raw.withColumn("dt_date", parse_panel_date(F.col("dt")))
    stored = dict(raw.dtypes)
    complete = F.lit(True)
    for c in FACT_REQUIRED:
        # A number that the fact's type cannot hold is as good as missing.
        complete = complete & (_fits(c, stored[c]) if c in FACT_DECIMALS else F.col("dt_date" if c == "dt" else c).isNotNull())
    return parsed, complete


def _fact_values() -> list[Column]:
    return [
        F.col("sale_amount").try_cast(AMOUNT).alias("sale_amount"),
        "stock_hour6_22_cnt",
        stockout_hours(F.col("hours_stock_status")).alias("total_stockout_hours"),
        (stockout_hours(F.col("hours_stock_status")) > 0).alias("stockout_flag"),
        F.col("discount").try_cast(FACT_DECIMALS["discount"]).alias("discount"),
        "holiday_flag",
        "activity_flag",
        *[F.col(c).try_cast(FACT_DECIMALS[c]).alias(c) for c in WEATHER],
    ]


# What decides between the rows of a key: the winner's amount and fingerprint, and the smallest
# fingerprint at that amount (as its complement, so that both are maxima).
RANKS = ["highest", "lowest"]


def key_versions(raw: DataFrame, cluster_by_series: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per key of the complete raw rows: the winning values ``v`` and what they won by.

    A single aggregation per key, with the arrays reduced to their stockout
    count and a fingerprint before the shuffle. Keys seldom repeat, so rows are
    dealt out first and sorted in parts of even size, however many of them an
    input file holds. Among a key's rows the largest ``sale_amount`` wins;
    exact repeats share a fingerprint and collapse. Versions of several
    deliveries can be merged later on (``merged_versions``).

    ``cluster_by_series`` hash-partitions by (store_id, product_id) instead,
    which also clusters the key, so a following per-series window needs no
    second shuffle. ``keep`` names further raw columns to take along from the
    winning row.
    """
    parsed, complete = _candidates(raw)
    rows = parsed.filter(complete).select(
        "store_id",
        "product_id",
        F.col("dt_date").alias("dt"),
        F.col("sale_amount").alias("amount"),
        row_fingerprint(RAW_COLUMNS).alias("fp"),
        F.struct(*_fact_values(), *keep).alias("v"),
    )
    rows = rows.repartition(*(SERIES if cluster_by_series else KEY))
    high = F.struct(F.col("amount").alias("a"), F.col("fp").alias("h"))
    low = F.struct(F.col("amount").alias("a"), F.bitwise_not(F.col("fp")).alias("n"))
    return rows.groupBy(*KEY).agg(F.max_by("v", high).alias("v"), F.max(high).alias("highest"), F.max(low).alias("lowest"))


def first_day(raw: DataFrame) -> date | None:
    """The first day with a row that can enter the fact."""
    parsed, complete = _candidates(raw)
    return parsed.where(complete).agg(F.min("dt_date")).first()[0]


def merged_versions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Key versions as if the raw rows of both had been resolved together."""
    both = first.unionByName(second).repartition(*KEY).groupBy(*KEY)
    return both.agg(F.max_by("v", "highest").alias("v"), *[F.max(c).alias(c) for c in RANKS])


def unresolved() -> Column:
    """Whether different rows tie at a key's top amount: then the largest and the smallest fingerprint there differ."""
    return F.col("highest.h") != F.bitwise_not(F.col("lowest.n"))


def resolve_keys(raw: DataFrame, cluster_by_series: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per key of the complete raw rows: the winning fact values and a conflict flag."""
    return key_versions(raw, cluster_by_series, keep).select(*KEY, "v", unresolved().alias("conflict"))


def fact_daily_sales(raw: DataFrame, cluster_by_series: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The daily sales fact, one row per (store_id, product_id, dt)."""
    resolved = resolve_keys(raw, cluster_by_series, keep)
    return resolved.filter(~F.col("conflict")).select(*KEY, "v.*")


def quarantine(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Raw rows unfit for the fact, with the reason: missing values, or a key whose repeats tie.

    ``resolved`` has one row per key. The raw rows are read once for both reasons.
    """
    parsed, complete = _candidates(raw)
    tied = resolved.filter("conflict").select(*[F.col(k).alias(f"q_{k}") for k in KEY])
    same_key = [F.col("dt_date" if k == "dt" else k) == F.col(f"q_{k}") for k in KEY]
    reason = F.when(~complete, "value_missing").when(F.col("q_store_id").isNotNull(), "key_unresolved")
    rows = parsed.join(tied, reduce(Column.__and__, same_key), "left").withColumn("reason", reason)
    return rows.where("reason is not null").drop("dt_date", *tied.columns)


def _value_counts(raw: DataFrame, key: str, values: list[str]) -> DataFrame:
    """How many raw rows carry each complete value (tuple) of a key."""
    present = reduce(Column.__and__, [F.col(c).isNotNull() for c in (key, *values)])
    return raw.filter(present).groupBy(key, *values).agg(F.count(F.lit(1)).alias("rows"))


def _most_common(counts: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, the value (tuple) that most rows carry; ties go to the smallest value."""
    # Largest count first, then smallest value: negate the value columns in the ordering struct.
    order = F.struct(F.col("rows"), *[(-F.col(c)).alias(f"neg_{c}") for c in values])
    best = counts.groupBy(key).agg(F.max_by(F.struct(*values), order).alias("v"))
    return best.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def path_counts(raw: DataFrame) -> DataFrame:
    """How many raw rows file a product under each four-level path."""
    return _value_counts(raw, "product_id", HIERARCHY)


def city_counts(raw: DataFrame) -> DataFrame:
    """How many raw rows place a store in each city."""
    return _value_counts(raw, "store_id", ["city_id"])


def product_paths(raw: DataFrame) -> DataFrame:
    """Per product in the raw panel, the four-level path most of its complete rows carry.

    Joined with a left join, this equals an inner join to ``dim_product`` for
    rows of the fact, without recomputing the fact's product list.
    """
    return _most_common(path_counts(raw), "product_id", HIERARCHY)


def dim_store(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Stores of the fact with the city most of their raw rows carry."""
    return dim_store_of(city_counts(raw), fact)


def dim_product(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Products of the fact with the four-level path most of their complete raw rows carry."""
    return dim_product_of(path_counts(raw), fact)


def dim_store_of(cities: DataFrame, fact: DataFrame) -> DataFrame:
    """The store dimension from ``city_counts``, which may come from several deliveries."""
    counts = cities.groupBy("store_id", "city_id").agg(F.sum("rows").alias("rows"))
    return fact.select("store_id").distinct().join(_most_common(counts, "store_id", ["city_id"]), "store_id", "left")


def dim_product_of(paths: DataFrame, fact: DataFrame) -> DataFrame:
    """The product dimension from ``path_counts``, which may come from several deliveries."""
    counts = paths.groupBy("product_id", *HIERARCHY).agg(F.sum("rows").alias("rows"))
    return fact.select("product_id").distinct().join(_most_common(counts, "product_id", HIERARCHY), "product_id", "left")


def missing_dimension_rows(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose store or product is absent from its dimension (empty when consistent)."""
    no_store = fact.join(stores.select("store_id"), "store_id", "left_anti")
    no_product = fact.join(products.select("product_id"), "product_id", "left_anti")
    return no_store.unionByName(no_product)


def fact_preview(fact: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` fact rows in date, store and product order (a trial load)."""
    return (
        fact.orderBy("dt", "store_id", "product_id")
        .limit(n)
        .select("store_id", "product_id", "dt", "sale_amount", "total_stockout_hours", "stockout_flag", "discount")
    )


def stores_per_city(stores: DataFrame) -> DataFrame:
    return stores.groupBy("city_id").agg(F.count(F.lit(1)).alias("stores"))
