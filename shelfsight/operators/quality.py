"""Profiling and data-quality checks over the raw panels, the fact and the basket tables.

Each check is a single aggregation pass (partial aggregation on the
executors, one small final merge) and returns a DataFrame; nothing is
sampled, so every row of the input is inspected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfsight.functions.exprs import exact_mean, exact_pct, parse_panel_date
from shelfsight.operators.warehouse import HIERARCHY, WEATHER


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _simple_type(dtype) -> str:
    return dtype.simpleString()


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table: name, 1-based position, type, table rows and columns."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name, df in tables.items():
        cols = [(c.name, i + 1, _simple_type(c.dataType)) for i, c in enumerate(df.schema.fields)]
        layout = spark.createDataFrame(cols, "column_name string, position int, data_type string")
        rows = df.agg(F.count(F.lit(1)).alias("table_rows"))
        frames.append(
            layout.crossJoin(rows).select(
                F.lit(name).alias("table_name"),
                "column_name",
                "position",
                "data_type",
                "table_rows",
                F.lit(len(cols)).cast("int").alias("table_columns"),
            )
        )
    return _union(frames)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column with its NULL count, from one pass over the table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
    )
    stack = counts.unpivot("__rows", df.columns, "column_name", "null_count")
    return stack.withColumnRenamed("__rows", "rows")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share per column, plus a '*' total row per table."""
    frames = []
    for name, df in tables.items():
        counts = null_counts(df)
        ncols = len(df.columns)
        per_col = counts.select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("null_count").cast("long").alias("null_count"),
            exact_pct(F.col("null_count"), F.col("rows")).alias("null_pct"),
        )
        total = counts.groupBy("rows").agg(F.sum("null_count").alias("null_count")).select(
            F.lit(name).alias("table_name"),
            F.lit("*").alias("column_name"),
            F.col("null_count").cast("long").alias("null_count"),
            exact_pct(F.col("null_count"), F.col("rows") * ncols).alias("null_pct"),
        )
        frames += [per_col, total]
    return _union(frames)


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Train against eval, column by column: positions, types, rows and NULLs on each side."""
    spark = left.sparkSession

    def side(df: DataFrame, prefix: str) -> DataFrame:
        layout = spark.createDataFrame(
            [(c.name, i + 1, _simple_type(c.dataType)) for i, c in enumerate(df.schema.fields)],
            f"column_name string, {prefix}_position int, {prefix}_type string",
        )
        counts = null_counts(df).select(
            "column_name", F.col("rows").alias(f"{prefix}_rows"), F.col("null_count").alias(f"{prefix}_nulls")
        )
        return layout.join(counts, "column_name", "left")

    rows = left.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        right.agg(F.count(F.lit(1)).alias("eval_rows"))
    )
    joined = side(left, "train").drop("train_rows").join(side(right, "eval").drop("eval_rows"), "column_name", "full")
    return joined.crossJoin(rows).select(
        "column_name",
        "train_position",
        "eval_position",
        "train_type",
        "eval_type",
        "train_rows",
        "eval_rows",
        F.col("train_nulls").cast("long"),
        F.col("eval_nulls").cast("long"),
    )


def row_digest(df: DataFrame) -> Column:
    """128 bits that stand for a whole row, so that comparing rows does not ship their arrays through a shuffle.

    Spark's hash passes over NULLs, so where they stand is hashed as well.
    """
    nulls = [F.transform(f.name, lambda x: x.isNull()) for f in df.schema if isinstance(f.dataType, ArrayType)]
    parts = [*(F.isnull(c) for c in df.columns), *nulls, *df.columns]
    return F.struct(F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole-row copies beyond the first per table (NULLs equal, arrays element-wise)."""
    frames = []
    for name, df in tables.items():
        kinds = df.groupBy(row_digest(df).alias("row")).agg(F.count(F.lit(1)).alias("n"))
        counts = kinds.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return _union(frames)


def duplicate_keys(raw: DataFrame, keys: tuple[str, ...] = ("store_id", "product_id", "dt")) -> DataFrame:
    """Key groups with two or more rows, with their row count and distinct whole rows.

    Grouping is partial-aggregated by whole row first, so a hot key never
    ships its raw rows to one task.
    """
    versions = raw.groupBy(*keys, row_digest(raw).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def entity_counts(raw: DataFrame, source: str) -> DataFrame:
    pair = F.when(F.col("store_id").isNotNull() & F.col("product_id").isNotNull(), F.struct("store_id", "product_id"))
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city_id").alias("cities"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(pair).alias("pairs"),
        F.count_distinct(parse_panel_date(F.col("dt"))).alias("dates"),
    ).select(F.lit(source).alias("source"), "*")


def date_profile(raw: DataFrame, source: str) -> DataFrame:
    """Span, distinct, unparseable and missing dates, and the largest gap between distinct dates.

    The gap is computed from the distinct dates only (a few hundred values),
    never by ordering the panel.
    """
    parsed = parse_panel_date(F.col("dt"))
    counts = raw.agg(
        F.min(parsed).alias("min_dt"),
        F.max(parsed).alias("max_dt"),
        F.count_distinct(parsed).alias("distinct_dates"),
        F.count_if(F.col("dt").isNotNull() & parsed.isNull()).alias("unparseable"),
        F.count_if(F.col("dt").isNull()).alias("null_dates"),
    )
    days = raw.select(parsed.alias("d")).filter(F.col("d").isNotNull()).distinct()
    gaps = days.agg(F.sort_array(F.collect_list("d")).alias("ds")).select(
        F.coalesce(
            F.array_max(
                F.transform(
                    F.slice(F.col("ds"), 2, F.greatest(F.size("ds") - 1, F.lit(0))),
                    lambda d, i: F.datediff(d, F.col("ds")[i]),
                )
            ),
            F.lit(0),
        ).alias("max_gap_days")
    )
    return counts.crossJoin(gaps).select(F.lit(source).alias("source"), "*")


FACT_NUMERIC = [
    "sale_amount",
    "stock_hour6_22_cnt",
    "total_stockout_hours",
    "discount",
    "holiday_flag",
    "activity_flag",
    *WEATHER,
]


#: Rank error of the first, approximate pass over a column, as one in so many rows.
PERCENTILE_ACCURACY = 2000


def exact_percentiles(values: DataFrame, shares: list[float]) -> DataFrame:
    """Exact interpolated percentiles ``q`` of ``v`` for each ``name``.

    Two passes over the rows: a mergeable sketch brackets each percentile's rank,
    then only the values inside a bracket are counted one by one. What is
    ordered in one place is thus a small share of a column's distinct values.
    """
    slack = 2 / PERCENTILE_ACCURACY
    marks = [min(max(s + d, 0.0), 1.0) for s in shares for d in (-slack, slack)]
    sketch = values.groupBy("name").agg(
        F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"), F.percentile_approx("v", marks, PERCENTILE_ACCURACY).alias("m")
    )
    # The sketch is too coarse for a handful of rows, which all lie in the bracket then.
    few = F.col("n") <= 4 * PERCENTILE_ACCURACY
    brackets = [
        F.struct(
            F.lit(i).alias("i"),
            (F.lit(share) * (F.col("n") - 1)).alias("place"),
            F.when(few, F.col("least")).otherwise(F.col("m")[2 * i]).alias("low"),
            F.when(few, F.col("most")).otherwise(F.col("m")[2 * i + 1]).alias("high"),
        )
        for i, share in enumerate(shares)
    ]
    brackets = sketch.where("n > 0").select("name", F.array(*brackets).alias("brackets"))
    # One row per column, a fixed number.
    brackets = F.broadcast(brackets)
    low, high = ([F.col("brackets")[i][side] for i in range(len(shares))] for side in ("low", "high"))
    inside = reduce(Column.__or__, [F.col("v").between(a, b) for a, b in zip(low, high)])
    upto = F.array(*[F.col("v") <= b for b in high])
    # Values outside all brackets are only counted, so that few rows are left to hold against each bracket.
    counted = values.where("v is not null").join(brackets, "name").groupBy("name", upto.alias("upto"), F.when(inside, F.col("v")).alias("v"))
    counted = counted.agg(F.count(F.lit(1)).alias("rows")).join(brackets, "name")
    counted = counted.select("name", "v", "rows", F.inline(F.filter("brackets", lambda b: F.get("upto", b["i"]))))
    counted = counted.groupBy("name", "i", "place", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.sum("rows").alias("rows"))
    bracket = Window.partitionBy("name", "i").orderBy(F.col("v").asc_nulls_first())
    ranked = counted.withColumn("upto", F.sum("rows").over(bracket)).where("v is not null")
    lower, upper = (F.min(F.when(F.col("upto") > f(F.col("place")), F.struct("upto", "v")))["v"] for f in (F.floor, F.ceil))
    found = ranked.groupBy("name", "i", "place").agg(lower.alias("lower"), upper.alias("upper"))
    floor, ceil = F.floor("place"), F.ceil("place")
    between = (ceil - F.col("place")) * F.col("lower") + (F.col("place") - floor) * F.col("upper")
    value = F.when(F.col("lower") == F.col("upper"), F.col("lower")).when(floor == ceil, F.col("lower")).otherwise(between)
    listed = found.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("i", value.alias("value")))).alias("q"))
    return listed.select("name", F.col("q.value").alias("q"))


def numeric_summary(fact: DataFrame, cols: list[str] = FACT_NUMERIC) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    columns = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols]
    long = fact.select(F.inline(F.array(*columns)))
    summary = long.groupBy("name").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    found = summary.join(exact_percentiles(long, [0.25, 0.5, 0.75]), "name", "left")
    quartiles = [F.col("q")[i].alias(p) for i, p in enumerate(["p25", "p50", "p75"])]
    return found.select(F.col("name").alias("column_name"), "n", "mean", "stddev", "min", *quartiles, "max")


def sales_sign_profile(fact: DataFrame) -> DataFrame:
    s = F.col("sale_amount")
    return fact.agg(
        F.count_if(s < 0).alias("negative"),
        F.count_if(s == 0).alias("zero"),
        F.count_if(s > 0).alias("positive"),
        F.count(F.lit(1)).alias("rows"),
        F.min(s).alias("min_sales"),
        F.max(s).alias("max_sales"),
    ).select(
        "negative", "zero", "positive", exact_pct(F.col("zero"), F.col("rows")).alias("zero_pct"), "min_sales", "max_sales"
    )


def array_length_check(raw: DataFrame, n: int = 24) -> DataFrame:
    """Length histogram of both hourly arrays; every row counts once per array."""
    lengths = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("hours_sale").alias("array_name"), F.size("hours_sale").alias("len")),
                F.struct(F.lit("hours_stock_status").alias("array_name"), F.size("hours_stock_status").alias("len")),
            )
        ).alias("x")
    ).select("x.array_name", F.when(F.col("x.len") >= 0, F.col("x.len")).alias("length"))
    return lengths.groupBy("array_name", "length").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "is_valid", F.coalesce(F.col("length") == n, F.lit(False))
    )


def array_domain_check(raw: DataFrame, allowed: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Distinct status values and how many rows hold each (NULL elements included)."""
    values = raw.filter(F.col("hours_stock_status").isNotNull()).select(
        F.explode(F.array_distinct("hours_stock_status")).alias("value")
    )
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("rows_containing")).withColumn(
        "is_allowed", F.coalesce(F.col("value").isin(*allowed), F.lit(False))
    )


def business_hours_expected(status: Column) -> Column:
    """Out-of-stock flags among slots 6 to 21 (0-based) of the status array."""
    return F.size(F.filter(F.slice(status, 7, 16), lambda x: x == 1))


def business_hours_check(raw: DataFrame) -> DataFrame:
    checked = F.col("stock_hour6_22_cnt").isNotNull() & (F.coalesce(F.size("hours_stock_status"), F.lit(-1)) == 24)
    match = F.col("stock_hour6_22_cnt") == business_hours_expected(F.col("hours_stock_status"))
    return raw.agg(
        F.count_if(checked).alias("checked"),
        F.count_if(checked & match).alias("matches"),
        F.count_if(checked & ~match).alias("mismatches"),
        F.count_if(~checked).alias("skipped"),
    )


def hourly_sum_check(raw: DataFrame) -> DataFrame:
    hourly = F.aggregate(
        F.col("hours_sale"),
        F.lit(0).cast("decimal(30,10)"),
        lambda acc, x: (acc + F.coalesce(x.cast("decimal(30,10)"), F.lit(0))).cast("decimal(30,10)"),
    )
    gap = F.abs(F.round(F.col("sale_amount").cast("decimal(30,10)"), 4) - F.round(hourly, 4))
    checked = raw.filter(F.col("sale_amount").isNotNull() & F.col("hours_sale").isNotNull()).select(gap.alias("gap"))
    return checked.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("gap") == 0).alias("exact_matches"),
        F.max("gap").cast("double").alias("max_abs_gap"),
        (F.sum(F.col("gap").cast("decimal(20,4)")) / F.nullif(F.count("gap"), F.lit(0))).cast("double").alias("mean_abs_gap"),
    )


def stockout_hours_profile(fact: DataFrame) -> DataFrame:
    h = F.col("total_stockout_hours")
    return fact.agg(
        F.count_if(F.col("stockout_flag")).alias("with_stockout"),
        F.count_if(~F.col("stockout_flag")).alias("without_stockout"),
        F.min(h).alias("min_hours"),
        F.max(h).alias("max_hours"),
        F.avg(h).alias("mean_hours"),
        F.avg(F.when(F.col("stockout_flag"), h)).alias("mean_hours_when_out"),
    )


def dependency_violations(raw: DataFrame) -> DataFrame:
    """Stores under more than one city and products under more than one complete path."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in HIERARCHY])
    stores = (
        raw.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count_distinct("city_id").alias("distinct_values"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("distinct_values") > 1)
        .select(F.lit("store_city").alias("relation"), F.col("store_id").alias("key_id"), "distinct_values", "rows")
    )
    path = F.when(complete, F.struct(*HIERARCHY))
    products = (
        raw.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct(path).alias("distinct_values"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("distinct_values") > 1)
        .select(
            F.lit("product_hierarchy").alias("relation"), F.col("product_id").alias("key_id"), "distinct_values", "rows"
        )
    )
    return stores.unionByName(products)


def series_coverage(fact: DataFrame, expected_days: int = 90) -> DataFrame:
    per_series = fact.groupBy("store_id", "product_id").agg(F.count_distinct("dt").alias("days"))
    return per_series.agg(
        F.count(F.lit(1)).alias("series"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").alias("mean_days"),
        F.count_if(F.col("days") < expected_days).alias("short_series"),
        F.count_if(F.col("days") > expected_days).alias("long_series"),
    )


def orphan_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows (repeats included) whose key has no parent; a NULL key is an orphan."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    orphans = child.select(key).join(parent_keys, key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans"))


def orphan_rows(relations: dict[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    return _union(
        [
            orphan_count(child, parent, key).select(F.lit(name).alias("relation"), "orphans")
            for name, (child, parent, key) in relations.items()
        ]
    )


def _rule(df: DataFrame, name: str, broken: Column) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(broken, F.lit(False))).alias("violations")).select(
        F.lit(name).alias("rule_name"), "violations"
    )


def rule_violations(fact: DataFrame, orders: DataFrame, lines: list[DataFrame]) -> DataFrame:
    h = F.col("total_stockout_hours")
    fact_rules = fact.agg(
        F.count_if((h < 0) | (h > 24)).alias("stockout_hours_range"),
        F.count_if(F.col("stockout_flag") != (h > 0)).alias("flag_matches_hours"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1.1)).alias("discount_range"),
        F.count_if(~F.col("holiday_flag").isin(0, 1)).alias("holiday_flag_binary"),
        F.count_if(~F.col("activity_flag").isin(0, 1)).alias("activity_flag_binary"),
    )
    names = fact_rules.columns
    fact_long = fact_rules.unpivot([], names, "rule_name", "violations")
    all_lines = reduce(lambda a, b: a.unionByName(b), [df.select("reordered") for df in lines])
    return _union(
        [
            fact_long,
            _rule(all_lines, "reordered_binary", ~F.col("reordered").isin(0, 1)),
            _rule(orders, "order_dow_range", (F.col("order_dow") < 0) | (F.col("order_dow") > 6)),
        ]
    )


def sales_outliers(fact: DataFrame) -> DataFrame:
    """Exact interpolated p95, p99, p99.9 and counts strictly above p99 and p99.9."""
    s = F.col("sale_amount").cast("double")
    quantiles = exact_percentiles(fact.select(F.lit("sales").alias("name"), s.alias("v")), [0.95, 0.99, 0.999])
    cuts = fact.agg(F.max(s).alias("max_sales")).join(quantiles, F.lit(True), "left").select(*(F.col("q")[i].alias(p) for i, p in enumerate(["p95u", "p99u", "p999u"])), "max_sales")
    above = (
        fact.select(s.alias("s"))
        .crossJoin(F.broadcast(cuts))
        .agg(
            F.count_if(F.col("s") > F.col("p99u")).alias("above_p99"),
            F.count_if(F.col("s") > F.col("p999u")).alias("above_p999"),
        )
    )
    return cuts.crossJoin(above).select(
        F.round("p95u", 4).alias("p95"),
        F.round("p99u", 4).alias("p99"),
        F.round("p999u", 4).alias("p999"),
        "max_sales",
        "above_p99",
        "above_p999",
    )


def approx_sales_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from a mergeable sketch: rank error at most n / accuracy."""
    s = F.col("sale_amount").cast("double")
    q = F.percentile_approx(s, [0.5, 0.95, 0.99, 0.999], accuracy)
    return fact.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p95", "p99", "p999"])]
    )


def discount_profile(fact: DataFrame) -> DataFrame:
    d = F.col("discount")
    summary = fact.agg(
        F.count_if(d == 0).alias("zero_discount"),
        F.count_if((d > 0) & (d <= 1)).alias("in_range"),
        F.count_if(d > 1).alias("above_one"),
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("min_discount"),
        F.max(d).alias("max_discount"),
        exact_mean(F.sum(d), F.count(d)).alias("mean_discount"),
    )
    values = (
        fact.filter(d > 1)
        .groupBy("discount")
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.sort_array(F.collect_list(F.struct("discount", "rows"))).alias("above_one_values"))
    )
    return summary.crossJoin(values).select(
        "zero_discount",
        "in_range",
        "above_one",
        "min_discount",
        "max_discount",
        "mean_discount",
        exact_pct(F.col("above_one"), F.col("rows")).alias("above_one_pct"),
        "above_one_values",
    )


def weather_profile(fact: DataFrame) -> DataFrame:
    names = {"precpt": "precpt", "avg_temperature": "temperature", "avg_humidity": "humidity", "avg_wind_level": "wind"}
    aggs = []
    for col, short in names.items():
        aggs += [F.min(col).alias(f"min_{short}"), F.max(col).alias(f"max_{short}")]
    return fact.agg(
        *aggs,
        F.count_if(F.col("precpt") < 0).alias("negative_rain"),
        F.count_if(F.col("avg_wind_level") < 0).alias("negative_wind"),
        F.count_if((F.col("avg_humidity") < 0) | (F.col("avg_humidity") > 100)).alias("humidity_out_of_range"),
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each value (as text; NULL its own row) for each listed column, in one pass."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("x")
    ).select("x.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def stockout_vs_sales(fact: DataFrame) -> DataFrame:
    zero = F.count_if(F.col("sale_amount") == 0)
    return fact.groupBy("stockout_flag").agg(
        F.count(F.lit(1)).alias("observations"),
        exact_mean(F.sum("sale_amount"), F.count(F.lit(1))).alias("avg_sales"),
        zero.alias("zero_sales_observations"),
        exact_pct(zero, F.count(F.lit(1))).alias("zero_sales_pct"),
    )


def holdout_consistency(train: DataFrame, holdout: DataFrame) -> DataFrame:
    parsed = parse_panel_date(F.col("dt"))
    ev = holdout.agg(
        F.count(F.lit(1)).alias("eval_rows"),
        F.min(parsed).alias("eval_min_dt"),
        F.max(parsed).alias("eval_max_dt"),
        F.count_distinct(parsed).alias("eval_days"),
    )
    train_end = train.agg(F.max(parsed).alias("train_max_dt"))

    def unseen(col: str, name: str) -> DataFrame:
        seen = train.select(col).filter(F.col(col).isNotNull()).distinct()
        return (
            holdout.select(col)
            .filter(F.col(col).isNotNull())
            .distinct()
            .join(seen, col, "left_anti")
            .agg(F.count(F.lit(1)).alias(name))
        )

    return (
        ev.crossJoin(unseen("store_id", "unseen_stores"))
        .crossJoin(unseen("product_id", "unseen_products"))
        .crossJoin(train_end)
        .select(
            "eval_rows",
            "eval_min_dt",
            "eval_max_dt",
            "eval_days",
            "unseen_stores",
            "unseen_products",
            (F.col("eval_min_dt") > F.col("train_max_dt")).alias("starts_after_train"),
        )
    )


def scorecard_rows(long: DataFrame) -> DataFrame:
    return long.select(
        "check_name", F.col("violations").cast("long").alias("violations"), (F.col("violations") == 0).alias("passed")
    )


def retail_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Every check on the raw train panel, with violation counts and pass or fail."""
    null_cells = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("int") for c in raw.columns])
    status = F.col("hours_stock_status")
    bad_len = (F.col("hours_sale").isNotNull() & (F.size("hours_sale") != 24)) | (
        status.isNotNull() & (F.size(status) != 24)
    )
    bh_checked = F.col("stock_hour6_22_cnt").isNotNull() & (F.coalesce(F.size(status), F.lit(-1)) == 24)
    parsed = parse_panel_date(F.col("dt"))
    counts = raw.agg(
        F.sum(null_cells).alias("null_cells"),
        F.count_if(bad_len).alias("bad_array_length"),
        F.count_if(F.coalesce(F.exists(status, lambda x: ~F.coalesce(x.isin(0, 1), F.lit(False))), F.lit(False))).alias(
            "bad_status_values"
        ),
        F.count_if(bh_checked & (F.col("stock_hour6_22_cnt") != business_hours_expected(status))).alias(
            "business_hours_mismatch"
        ),
        F.count_if(F.col("sale_amount") < 0).alias("negative_sales"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1.1)).alias("discount_out_of_range"),
        F.count_if(
            (F.col("holiday_flag").isNotNull() & ~F.col("holiday_flag").isin(0, 1))
            | (F.col("activity_flag").isNotNull() & ~F.col("activity_flag").isin(0, 1))
        ).alias("flag_out_of_domain"),
        F.count_if(
            (F.col("precpt") < 0)
            | (F.col("avg_wind_level") < 0)
            | (F.col("avg_humidity") < 0)
            | (F.col("avg_humidity") > 100)
        ).alias("weather_out_of_range"),
        F.count_if(F.col("dt").isNotNull() & parsed.isNull()).alias("bad_dates"),
    )
    row_checks = counts.unpivot([], counts.columns, "check_name", "violations")
    dup_rows = duplicate_rows({"t": raw}).select(
        F.lit("duplicate_rows").alias("check_name"), F.col("duplicate_rows").alias("violations")
    )
    key_groups = raw.groupBy("store_id", "product_id", "dt").agg(F.count(F.lit(1)).alias("n"))
    dup_keys = key_groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")).select(
        F.lit("duplicate_keys").alias("check_name"), "violations"
    )
    deps = dependency_violations(raw)
    conflicts = [
        deps.filter(F.col("relation") == rel)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(name).alias("check_name"), "violations")
        for rel, name in (("store_city", "store_city_conflicts"), ("product_hierarchy", "product_hierarchy_conflicts"))
    ]
    return scorecard_rows(_union([row_checks, dup_rows, dup_keys, *conflicts]))


def basket_quality_scorecard(
    departments: DataFrame,
    aisles: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    prior: DataFrame,
    train: DataFrame,
) -> DataFrame:
    """The basket checks: repeated keys, orphans, domains and order consistency."""

    def beyond_first(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    def orphans(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
        return orphan_count(child, parent, key).select(F.lit(name).alias("check_name"), F.col("orphans").alias("violations"))

    lines = prior.select("reordered").unionByName(train.select("reordered"))
    order_checks = orders.agg(
        F.count_if((F.col("order_dow") < 0) | (F.col("order_dow") > 6)).alias("order_dow_out_of_range"),
        F.count_if((F.col("order_hour_of_day") < 0) | (F.col("order_hour_of_day") > 23)).alias("order_hour_out_of_range"),
        F.count_if(~F.coalesce(F.col("eval_set").isin("prior", "train", "test"), F.lit(False))).alias("eval_set_invalid"),
        F.count_if((F.col("order_number") == 1) & F.col("days_since_prior_order").isNotNull()).alias(
            "first_order_gap_present"
        ),
    )
    parts = [
        beyond_first(prior, ["order_id", "product_id"], "prior_duplicate_keys"),
        beyond_first(train, ["order_id", "product_id"], "train_duplicate_keys"),
        orphans(prior, orders, "order_id", "prior_orphan_orders"),
        orphans(train, orders, "order_id", "train_orphan_orders"),
        orphans(prior, products, "product_id", "prior_orphan_products"),
        orphans(train, products, "product_id", "train_orphan_products"),
        orphans(products, aisles, "aisle_id", "products_orphan_aisles"),
        orphans(products, departments, "department_id", "products_orphan_departments"),
        _rule(lines, "reordered_not_binary", ~F.col("reordered").isin(0, 1)).withColumnRenamed("rule_name", "check_name"),
        order_checks.unpivot([], order_checks.columns, "check_name", "violations"),
        beyond_first(orders, ["order_id"], "duplicate_order_ids"),
    ]
    return scorecard_rows(_union(parts))


def rejection_counts(rows: DataFrame, source: str) -> DataFrame:
    """Rows kept out per load and reason, beside all delivered rows of the load.

    ``rows`` holds every delivered row as its ``load`` and ``reason`` (NULL
    when the row was taken in). The window runs over the counts only.
    """
    counts = rows.groupBy("load", "reason").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("load_rows", F.sum("rows").over(Window.partitionBy("load")))
    return counts.filter(F.col("reason").isNotNull()).select(F.lit(source).alias("source"), "load", "reason", "rows", "load_rows")
