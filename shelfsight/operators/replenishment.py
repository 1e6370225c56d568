"""Replenishment rollups, leaderboards and lookups over the recommendations ("recs").

Rollups group by store, product or category path with partial aggregation.
Per-group "top" and "first" picks use ``max_by`` aggregates or row-number
windows with a limit filter, which Spark evaluates as a per-partition
group limit before the shuffle, so a store holding a large share of all
rows never ships them all to one task. Dashboard lookups for one store or
product are whole-table operators with optional filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.exprs import exact_mean, exact_pct, tier_order
from shelfsight.operators.warehouse import HIERARCHY


def actual_value(recs: DataFrame) -> Column:
    """Actual sales, exact decimal when the recs carry it."""
    return F.col("actual_exact") if "actual_exact" in recs.columns else F.col("actual_sales")


# Least common multiple of the frame sizes 1..7: 420 / rows is a whole number for every frame,
# so rolling_7_sum * (420 / rows) is an exact decimal and sums of means stay exact.
FRAME_LCM = 420


def predicted_value(recs: DataFrame) -> Column:
    """Predicted sales scaled by ``FRAME_LCM`` as an exact decimal when the recs carry frame totals."""
    if "rolling_7_sum" in recs.columns:
        return F.col("rolling_7_sum") * F.expr(f"{FRAME_LCM} div rolling_7_rows")
    return F.col("predicted_sales")


def predicted_scale(recs: DataFrame) -> int:
    return FRAME_LCM if "rolling_7_sum" in recs.columns else 1


def _round(c: Column, digits: int) -> Column:
    return F.round(c, digits).cast("double")


def _predicted_total(recs: DataFrame) -> Column:
    """The sum of ``predicted_value``, with room for the digits of a division when it is exact."""
    total = F.sum(predicted_value(recs))
    return total.cast("decimal(28,4)") if predicted_scale(recs) > 1 else total


def _mean_qty(digits: int = 2) -> Column:
    return exact_mean(F.sum(F.col("recommended_reorder_qty").cast("decimal(20,0)")), F.count(F.lit(1)), digits).cast("double")


def business_kpis(recs: DataFrame) -> DataFrame:
    a, p, k = actual_value(recs), _predicted_total(recs), predicted_scale(recs)
    return recs.agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        _round(F.sum(a), 2).alias("total_actual_sales"),
        _round(p / k, 2).alias("total_predicted_sales"),
        exact_mean(F.sum(a), F.count(a)).cast("double").alias("avg_actual_sales"),
        _round(p / F.nullif(k * F.count(F.lit(1)), F.lit(0)), 4).alias("avg_predicted_sales"),
        *[F.count_if(F.col("stockout_risk") == t).alias(f"{t.lower()}_risk") for t in ("HIGH", "MEDIUM", "LOW")],
        *[
            F.count_if(F.col("replenishment_priority") == t).alias(f"{t.lower()}_priority")
            for t in ("HIGH", "MEDIUM", "LOW")
        ],
        _mean_qty().alias("avg_reorder_qty"),
    )


def _group_measures(recs: DataFrame, rows_name: str, risk_name: str) -> list[Column]:
    a, p, k = actual_value(recs), _predicted_total(recs), predicted_scale(recs)
    high = F.count_if(F.col("stockout_risk") == "HIGH")
    return [
        F.count(F.lit(1)).alias(rows_name),
        _round(F.sum(a), 2).alias("total_sales"),
        _round(p / k, 2).alias("predicted_sales"),
        high.alias(risk_name),
        F.count_if(F.col("replenishment_priority") == "HIGH").alias("urgent_reorders"),
        _mean_qty().alias("avg_reorder_qty"),
        exact_pct(high, F.count(F.lit(1))).alias("high_risk_pct"),
    ]


def store_recommendations(recs: DataFrame) -> DataFrame:
    """Per store; ``products`` and ``high_risk_products`` count store-product-days."""
    return recs.groupBy("store_id").agg(*_group_measures(recs, "products", "high_risk_products"))


def product_recommendations(recs: DataFrame) -> DataFrame:
    return recs.groupBy("product_id", *HIERARCHY).agg(*_group_measures(recs, "observations", "high_risk_days"))


def category_summary(product_recs: DataFrame) -> DataFrame:
    """Per four-level path, from the already rounded product figures."""
    return product_recs.groupBy(*HIERARCHY).agg(
        F.count(F.lit(1)).alias("products"),
        _round(F.sum(F.col("total_sales").cast("decimal(38,2)")), 2).alias("total_sales"),
        _round(F.sum(F.col("predicted_sales").cast("decimal(38,2)")), 2).alias("predicted_sales"),
        F.sum("high_risk_days").cast("long").alias("high_risk_days"),
        F.sum("urgent_reorders").cast("long").alias("urgent_reorders"),
        exact_mean(F.sum(F.col("avg_reorder_qty").cast("decimal(20,2)")), F.count(F.lit(1)), 2)
        .cast("double")
        .alias("avg_reorder_qty"),
        exact_pct(F.sum("high_risk_days"), F.sum("observations")).alias("high_risk_pct"),
    )


def top_recommendations(recs: DataFrame, k: int = 20) -> DataFrame:
    return (
        recs.filter(F.col("replenishment_priority") == "HIGH")
        .orderBy(
            F.desc("predicted_sales"), F.desc("recommended_reorder_qty"), "store_id", "product_id", "dt"
        )
        .limit(k)
        .select(
            "store_id",
            "product_id",
            "dt",
            "predicted_sales",
            "recommended_reorder_qty",
            "stockout_risk",
            "replenishment_priority",
        )
    )


def urgent_actions(recs: DataFrame, k: int = 10, require_priority: bool = True) -> DataFrame:
    cond = F.col("stockout_risk") == "HIGH"
    if require_priority:
        cond = cond & (F.col("replenishment_priority") == "HIGH")
    return (
        recs.filter(cond)
        .orderBy(F.desc("recommended_reorder_qty"), F.desc("predicted_sales"), "store_id", "product_id", "dt")
        .limit(k)
        .select(
            "store_id",
            "product_id",
            "dt",
            F.round("predicted_sales", 2).alias("predicted_demand"),
            F.round("recommended_reorder_qty", 0).alias("reorder_qty"),
            "stockout_risk",
            "replenishment_priority",
        )
    )


def store_leaderboard(store_recs: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("high_risk_products"), F.desc("predicted_sales"), "store_id"]
    top = store_recs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "store_id",
        "high_risk_products",
        "predicted_sales",
        "urgent_reorders",
        "high_risk_pct",
    )


# Descending leaderboard orders: (filter or None, order columns), then the natural key ascending.
LEADERBOARD_PRESETS = {
    "stores_by_risk": (None, ["high_risk_products", "predicted_sales"], "store_id"),
    "stores_by_urgency": ("high_risk_products > 0", ["high_risk_products", "urgent_reorders"], "store_id"),
    "stores_by_risk_share": (None, ["high_risk_pct"], "store_id"),
    "stores_by_demand": (None, ["predicted_sales"], "store_id"),
    "products_by_urgency": (None, ["urgent_reorders", "predicted_sales"], "product_id"),
    "products_by_risk_share": (None, ["high_risk_pct", "predicted_sales"], "product_id"),
    "categories_by_urgency": (
        None,
        ["urgent_reorders", "high_risk_pct"],
        ["management_group_id", "first_category_id", "second_category_id", "third_category_id"],
    ),
    "test_rows_by_stockout": (None, ["rolling_7_stockout_days", "rolling_7_mean"], ["store_id", "product_id", "dt"]),
}


def leaderboard(df: DataFrame, preset: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a rollup in one of the named descending orders, with a 1-based position."""
    cond, cols, key = LEADERBOARD_PRESETS[preset]
    keys = [key] if isinstance(key, str) else key
    rows = df if cond is None else df.filter(cond)
    order = [F.desc(c) for c in cols] + [F.asc_nulls_last(c) for c in keys]
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Boards of one report: name, preset and number of rows.
BOARDS = {
    "store_urgency": ("stores_by_urgency", 5),
    "store_risk": ("stores_by_risk_share", 5),
    "store_demand": ("stores_by_demand", 5),
    "product_urgency": ("products_by_urgency", 10),
    "product_risk": ("products_by_risk_share", 10),
    "category_urgency": ("categories_by_urgency", 10),
    "series_stockout": ("test_rows_by_stockout", 10),
}


def leaderboards(stores: DataFrame, products: DataFrame, categories: DataFrame, test_rows: DataFrame) -> DataFrame:
    """All boards under each other: position, the ids that name a row, and one or two measures as doubles."""
    sources = {"store": stores, "product": products, "category": categories, "series": test_rows}
    ids = {"store_id": "int", "product_id": "int", "dt": "date", **dict.fromkeys(HIERARCHY, "int")}
    out = None
    for board, (preset, k) in BOARDS.items():
        _, measures, key = LEADERBOARD_PRESETS[preset]
        named = [key] if isinstance(key, str) else key
        values = [F.col(m).cast("double") for m in measures] + [F.lit(None).cast("double")]
        rows = leaderboard(sources[board.split("_")[0]], preset, k).select(
            F.lit(board).alias("board"),
            "position",
            *[(F.col(c) if c in named else F.lit(None)).cast(t).alias(c) for c, t in ids.items()],
            values[0].alias("measure_1"),
            values[1].alias("measure_2"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _latest_dt(recs: DataFrame) -> DataFrame:
    return F.broadcast(recs.agg(F.max("dt").alias("latest_dt")))


def search_recommendations(
    recs: DataFrame,
    store: int | None = None,
    product: int | None = None,
    risks: list[str] | None = None,
    priorities: list[str] | None = None,
    department: int | None = None,
    latest_only: bool = False,
    sort_by: str = "quantity",
    limit: int = 500,
) -> DataFrame:
    """Optional filters joined by AND, then the first ``limit`` rows in the chosen order."""
    df = recs
    if store is not None:
        df = df.filter(F.col("store_id") == store)
    if product is not None:
        df = df.filter(F.col("product_id") == product)
    if risks:
        df = df.filter(F.col("stockout_risk").isin(*risks))
    if priorities:
        df = df.filter(F.col("replenishment_priority").isin(*priorities))
    if department is not None:
        df = df.filter(F.col("management_group_id") == department)
    if latest_only:
        df = df.join(_latest_dt(recs), F.col("dt") == F.col("latest_dt")).drop("latest_dt")
    orders = {
        "quantity": [F.desc("recommended_reorder_qty")],
        "demand": [F.desc("predicted_sales")],
        "risk": [tier_order(F.col("stockout_risk")), F.desc("recommended_reorder_qty")],
    }
    if sort_by not in orders:
        raise ValueError(f"sort_by must be one of {sorted(orders)}")
    return (
        df.orderBy(*orders[sort_by], "store_id", "product_id", "dt")
        .limit(limit)
        .select(
            "store_id",
            "product_id",
            "dt",
            F.coalesce("management_group_id", F.lit(6)).alias("department"),
            "predicted_sales",
            "stockout_risk",
            "replenishment_priority",
            "recommended_reorder_qty",
            "risk_explanation",
        )
    )


def risk_summary_counts(
    recs: DataFrame, as_of: str | None = None, store: int | None = None, department: int | None = None
) -> DataFrame:
    """HIGH, MEDIUM, LOW and TOTAL rows on one date (default the latest), zero-filled."""
    df = recs
    if as_of is None:
        df = df.join(_latest_dt(recs), F.col("dt") == F.col("latest_dt"))
    else:
        df = df.filter(F.col("dt") == F.lit(as_of).cast("date"))
    if store is not None:
        df = df.filter(F.col("store_id") == store)
    if department is not None:
        df = df.filter(F.col("management_group_id") == department)
    counts = df.agg(
        *[F.count_if(F.col("stockout_risk") == t).alias(t) for t in ("HIGH", "MEDIUM", "LOW")],
        F.count(F.lit(1)).alias("TOTAL"),
    )
    return counts.unpivot([], ["HIGH", "MEDIUM", "LOW", "TOTAL"], "risk", "rows")


def series_forecast(recs: DataFrame, store: int | None = None, product: int | None = None) -> DataFrame:
    df = recs
    if store is not None:
        df = df.filter(F.col("store_id") == store)
    if product is not None:
        df = df.filter(F.col("product_id") == product)
    return df.select(
        "store_id",
        "product_id",
        "dt",
        "actual_sales",
        "predicted_sales",
        (F.col("predicted_sales") - F.col("actual_sales")).alias("difference"),
        "recommended_reorder_qty",
        "stockout_risk",
    )


def forecast_trend(recs: DataFrame) -> DataFrame:
    """Daily sums per product and per store, from one scan (each row fanned out to both levels)."""
    a, p, k = actual_value(recs), predicted_value(recs), predicted_scale(recs)
    long = recs.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("level"), F.col("product_id").alias("id")),
                F.struct(F.lit("store").alias("level"), F.col("store_id").alias("id")),
            )
        ).alias("g"),
        "dt",
        a.alias("a"),
        p.alias("p"),
        "recommended_reorder_qty",
    )
    return long.groupBy(F.col("g.level").alias("level"), F.col("g.id").alias("id"), "dt").agg(
        _round(F.sum("a"), 1).alias("actual"),
        _round(F.sum("p") / k, 1).alias("predicted"),
        F.round(F.sum("recommended_reorder_qty"), 0).alias("quantity"),
    )


def key_catalog(catalogs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Sorted distinct non-NULL ids per named catalog."""
    frames = [
        df.select(F.lit(name).alias("catalog"), F.col(col).alias("id")).filter(F.col("id").isNotNull()).distinct()
        for name, (df, col) in catalogs.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("catalog", "id")


def store_status(store_recs: DataFrame) -> DataFrame:
    p = F.col("high_risk_pct")
    status = F.when(p < 10, "Good").when(p < 15, "Attention").otherwise("Action Required")
    return store_recs.select("store_id", "high_risk_pct", status.alias("status"))


def status_tiers(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Members of each status per entity; a tier without members counts 0."""
    found = stores.select(F.lit("store").alias("entity"), "status").unionByName(
        products.select(F.lit("product").alias("entity"), "status")
    )
    counts = found.groupBy("entity", "status").agg(F.count(F.lit(1)).alias("n"))
    tiers = [(e, s) for e in ("store", "product") for s in ("Good", "Attention", "Action Required")]
    every = stores.sparkSession.createDataFrame(tiers, "entity string, status string")
    return every.join(counts, ["entity", "status"], "left").select(
        "entity", "status", F.coalesce("n", F.lit(0)).cast("long").alias("members")
    )


# Department names of the retail management groups 0 to 6; other ids show as 'Category <id>'.
DEPARTMENT_NAMES = {
    0: "Leafy & Green Vegetables",
    1: "Root Vegetables & Tubers",
    2: "Fresh Fruits & Berries",
    3: "Herbs & Seasonings",
    4: "Specialty & Organic Produce",
    5: "Pre-cut & Packaged Fresh",
    6: "General Perishable Produce",
}


def department_name(group: Column) -> Column:
    expr = None
    for gid, name in DEPARTMENT_NAMES.items():
        expr = (F.when(group == gid, name)) if expr is None else expr.when(group == gid, name)
    return expr.otherwise(F.concat(F.lit("Category "), group.cast("string")))


def product_status(product_recs: DataFrame) -> DataFrame:
    p = F.col("high_risk_pct")
    status = F.when(p < 20, "Good").when(p < 50, "Attention").otherwise("Action Required")
    priority = F.when(p < 20, "LOW").when(p < 50, "MEDIUM").otherwise("HIGH")
    return product_recs.select(
        "product_id",
        "management_group_id",
        department_name(F.col("management_group_id")).alias("department"),
        "high_risk_pct",
        status.alias("status"),
        priority.alias("priority"),
    )


def search_products(
    statuses: DataFrame,
    department: str | None = None,
    status: str | None = None,
    priority: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Filter classified products; the keyword is literal text inside the department name or the id."""
    df = statuses
    if department is not None:
        df = df.filter(F.col("department") == department)
    if status is not None:
        df = df.filter(F.col("status") == status)
    if priority is not None:
        df = df.filter(F.col("priority") == priority)
    if keyword is not None and keyword.strip():
        k = F.lit(keyword.strip().lower())
        df = df.filter(
            F.contains(F.lower("department"), k) | F.contains(F.col("product_id").cast("string"), k)
        )
    return df.select("product_id", "department", "high_risk_pct", "status", "priority")


def store_top_products(recs: DataFrame, pool: int = 50, k: int = 5) -> DataFrame:
    """Per store, the first ``k`` distinct products among its ``pool`` largest reorders."""
    order = [F.desc("recommended_reorder_qty"), "product_id", F.desc("dt")]
    by_store = Window.partitionBy("store_id").orderBy(*order)
    pooled = recs.withColumn("rn", F.row_number().over(by_store)).filter(F.col("rn") <= pool)
    first = pooled.withColumn(
        "pn", F.row_number().over(Window.partitionBy("store_id", "product_id").orderBy("rn"))
    ).filter(F.col("pn") == 1)
    ranked = first.withColumn("position", F.row_number().over(Window.partitionBy("store_id").orderBy("rn")))
    return ranked.filter(F.col("position") <= k).select(
        "store_id",
        F.col("position").cast("int"),
        "product_id",
        "dt",
        "recommended_reorder_qty",
        "predicted_sales",
    )


def demand_diagnostics(recs: DataFrame) -> DataFrame:
    """Per series: demand level, latest state, trend and variability, from one aggregation."""
    last = F.max_by(F.struct("stockout_risk", "recommended_reorder_qty", "predicted_sales"), "dt")
    per = recs.groupBy("store_id", "product_id").agg(
        F.avg("predicted_sales").alias("avg_predicted"),
        F.sum("actual_sales").alias("total_actual"),
        last.alias("last"),
        F.min_by("predicted_sales", "dt").alias("first_pred"),
        F.stddev_samp("actual_sales").alias("sd_actual"),
        F.avg("actual_sales").alias("mean_actual"),
    )
    change = 100 * (F.col("last.predicted_sales") - F.col("first_pred")) / F.greatest(F.lit(0.1), F.col("first_pred"))
    cv = F.col("sd_actual") / F.greatest(F.lit(0.1), F.col("mean_actual"))
    out = per.select(
        "store_id",
        "product_id",
        "avg_predicted",
        "total_actual",
        F.col("last.stockout_risk").alias("latest_risk"),
        F.col("last.recommended_reorder_qty").alias("latest_qty"),
        F.bround(F.col("last.predicted_sales"), 0).cast("long").alias("next_day_demand"),
        change.alias("change_pct"),
        cv.alias("cv"),
    )
    out = out.withColumn(
        "demand_change",
        F.when(F.col("change_pct") > 5, "Increasing").when(F.col("change_pct") < -5, "Decreasing").otherwise("Stable"),
    ).withColumn("pattern", F.when(F.col("cv") < 0.3, "Stable").otherwise("Changing"))
    insight = F.concat(
        F.lit("Demand is "),
        F.lower("demand_change"),
        F.lit(" ("),
        F.format_number(F.col("change_pct"), 1),
        F.lit("% over the period); expect about "),
        F.col("next_day_demand").cast("string"),
        F.lit(" units tomorrow."),
    )
    return out.withColumn("insight", insight).select(
        "store_id",
        "product_id",
        "avg_predicted",
        "total_actual",
        "latest_risk",
        "latest_qty",
        "next_day_demand",
        "change_pct",
        "demand_change",
        "cv",
        "pattern",
        "insight",
    )


def priority_label(priority: Column, names: tuple[str, str, str] = ("Urgent", "Monitor", "Normal")) -> Column:
    return F.when(priority == "HIGH", names[0]).when(priority == "MEDIUM", names[1]).when(priority == "LOW", names[2])


def _risk_rank(risk: Column) -> Column:
    return F.when(risk == "HIGH", 3).when(risk == "MEDIUM", 2).when(risk == "LOW", 1).otherwise(0)


FOCUS_FIELDS = ["store_id", "product_id", "dt", "stockout_risk", "recommended_reorder_qty", "predicted_sales", "replenishment_priority"]


def focus_recommendation(recs: DataFrame) -> DataFrame:
    """The one row to focus on per store, per product and overall (``max_by`` aggregates)."""
    row = F.struct(*FOCUS_FIELDS)
    risk = _risk_rank(F.col("stockout_risk"))
    qty = F.col("recommended_reorder_qty")
    store = recs.groupBy(F.col("store_id").alias("key_id")).agg(
        F.max_by(row, F.struct(risk, qty, F.col("dt"), -F.col("product_id"))).alias("r")
    ).withColumn("level", F.lit("store"))
    product = recs.groupBy(F.col("product_id").alias("key_id")).agg(
        F.max_by(row, F.struct(risk, qty, F.col("dt"), -F.col("store_id"))).alias("r")
    ).withColumn("level", F.lit("product"))
    qualifying = recs.filter((F.col("stockout_risk") == "HIGH") | (F.col("replenishment_priority") == "HIGH"))
    overall = (
        qualifying.agg(F.max_by(row, F.struct(qty, F.col("dt"), -F.col("store_id"), -F.col("product_id"))).alias("r"))
        .filter(F.col("r").isNotNull())
        .select(F.lit(None).cast("int").alias("key_id"), "r", F.lit("overall").alias("level"))
    )
    out = store.unionByName(product).unionByName(overall)
    return out.select(
        "level",
        "key_id",
        *[F.col(f"r.{c}").alias(c) for c in FOCUS_FIELDS[:-1]],
        priority_label(F.col("r.replenishment_priority")).alias("priority_label"),
    )


def daily_alert_digest(recs: DataFrame, k: int = 10) -> DataFrame:
    """Products with the most HIGH-risk, HIGH-priority store-days; empty means no alert."""
    hot = recs.filter((F.col("stockout_risk") == "HIGH") & (F.col("replenishment_priority") == "HIGH"))
    per = hot.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("high_risk_stores"),
        F.avg("predicted_sales").alias("mean_pred"),
        exact_mean(F.sum(F.col("recommended_reorder_qty").cast("decimal(20,0)")), F.count(F.lit(1)), 1)
        .cast("double")
        .alias("avg_reorder_qty"),
    )
    top = per.orderBy(F.desc("high_risk_stores"), F.desc("mean_pred"), "product_id").limit(k)
    return top.select(
        "product_id",
        "high_risk_stores",
        F.round("mean_pred", 2).alias("avg_predicted_demand"),
        "avg_reorder_qty",
        F.lit("HIGH").alias("priority"),
        F.concat(
            F.lit("Product "),
            F.col("product_id").cast("string"),
            F.lit(": high stockout risk on "),
            F.col("high_risk_stores").cast("string"),
            F.lit(" store-days, about "),
            F.format_number(F.col("mean_pred"), 2),
            F.lit(" units a day expected."),
        ).alias("alert_line"),
    )
