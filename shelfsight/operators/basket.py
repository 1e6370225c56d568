"""Grocery basket analytics: loading, reorder behaviour, frequent itemsets and association rules.

Order lines are the large input. They are de-duplicated with a partial
aggregation on (order, product), joined to orders with a sort-merge join,
and aggregated per product; the catalog tables are small and broadcast.
Frequent names and pairs are counted directly, since rule mining cuts baskets
to a few hundred names. Rules are built from the itemset counts alone.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.exprs import exact_pct, exact_ratio

LINE_KEY = ["order_id", "product_id"]


def loaded_lines(lines: DataFrame) -> DataFrame:
    """One line per (order, product): repeats collapse; conflicts keep the smallest cart position, then reordered.

    Lines seldom repeat, so they are dealt out first and sorted in parts of even size, however many an input file holds.
    """
    best = lines.repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(F.min(F.struct("add_to_cart_order", "reordered")).alias("b"))
    return best.select(*LINE_KEY, "b.add_to_cart_order", "b.reordered")


def ingest_report(name: str, read: DataFrame, loaded: DataFrame, keys: list[str]) -> DataFrame:
    a = read.agg(F.count(F.lit(1)).alias("rows_read"))
    # Most keys come once, so rows are dealt out before they are grouped, not after.
    groups = loaded.repartition(*keys).groupBy(*keys).count()
    known = F.col(keys[0]).isNotNull() if len(keys) == 1 else F.lit(True)
    b = groups.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows_loaded"), F.count_if(known).alias("distinct_keys"))
    return a.crossJoin(b).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "distinct_keys")


def append_missing(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Resume a partial line load: add only keys that ``current`` lacks; existing rows win.

    Idempotent: applying it to its own output with the same incoming rows
    adds nothing.
    """
    missing = loaded_lines(incoming).join(current.select(*LINE_KEY), LINE_KEY, "left_anti")
    return current.select(*LINE_KEY, "add_to_cart_order", "reordered").unionByName(missing)


def basket_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    # Aisles and departments are fixed small tables; the product catalog grows with the data,
    # so its joins are left to the planner's size statistics.
    return (
        products.join(F.broadcast(aisles), "aisle_id")
        .join(F.broadcast(departments), "department_id")
        .select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")
    )


def signal(rate: Column, high: float, medium: float) -> Column:
    return F.when(rate >= high, "HIGH").when(rate >= medium, "MEDIUM").otherwise("LOW")


def reorder_behavior(
    prior: DataFrame,
    train: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Per product: purchases, reorders, rate, buyers, cart position, popularity rank and signal.

    ``prior`` and ``train`` are lines as loaded. The count of distinct buyers
    is planned as a two-level aggregation, so a product in a large share of
    all lines is merged from partial counts rather than raw lines.
    """
    lines = prior.unionByName(train).join(orders.select("order_id", "user_id"), "order_id")
    catalog = basket_catalog(products, aisles, departments).select("product_id", "product_name", "aisle", "department")
    # Aggregate first, then join the catalog once: products outside it drop either way.
    per = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_if(F.col("reordered") == 1).alias("reorder_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("add_to_cart_order").alias("cart_sum"),
    )
    per = per.join(catalog, "product_id")
    rate = exact_pct(F.col("reorder_count"), F.col("purchase_count"))
    # One row per product (bounded by the catalog): a global rank window is safe here.
    return per.select(
        "product_id",
        "product_name",
        "aisle",
        "department",
        "purchase_count",
        "reorder_count",
        rate.alias("reorder_rate_pct"),
        "unique_users",
        exact_ratio(F.col("cart_sum"), F.col("purchase_count"), 2).alias("avg_cart_position"),
        F.rank().over(Window.orderBy(F.desc("purchase_count"))).cast("int").alias("popularity_rank"),
        signal(rate, 60, 35).alias("reorder_signal"),
    )


def _mean_rate(col: str = "reorder_rate_pct", digits: int = 2) -> Column:
    return F.round(F.avg(F.col(col).cast("decimal(12,2)")), digits).cast("double")


def reorder_signal_summary(behavior: DataFrame) -> DataFrame:
    return behavior.groupBy("reorder_signal").agg(F.count(F.lit(1)).alias("products"), _mean_rate().alias("avg_reorder_rate"))


def top_purchased(behavior: DataFrame, n: int = 20) -> DataFrame:
    return (
        behavior.orderBy(F.desc("purchase_count"), "product_id")
        .limit(n)
        .select("product_id", "product_name", "department", "purchase_count", "reorder_rate_pct", "popularity_rank")
    )


def top_reordered(behavior: DataFrame, n: int = 20, min_purchases: int = 1000) -> DataFrame:
    return (
        behavior.filter(F.col("purchase_count") >= min_purchases)
        .orderBy(F.desc("reorder_rate_pct"), F.desc("purchase_count"), "product_id")
        .limit(n)
        .select("product_id", "product_name", "department", "purchase_count", "reorder_rate_pct")
    )


def basket_group_summary(behavior: DataFrame, top_aisles: int = 20) -> DataFrame:
    def by(col: str, level: str) -> DataFrame:
        return behavior.groupBy(F.col(col).alias("name")).agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("purchase_count").alias("purchases"),
            F.sum("reorder_count").alias("reorders"),
            _mean_rate().alias("avg_reorder_rate"),
        ).select(F.lit(level).alias("level"), "*")

    aisles = by("aisle", "aisle").orderBy(F.desc("purchases"), "name").limit(top_aisles)
    return by("department", "department").unionByName(aisles)


def basket_transactions(
    prior: DataFrame,
    orders: DataFrame,
    behavior: DataFrame,
    top_products: int = 300,
    max_users: int = 20000,
) -> DataFrame:
    """Prior baskets of the heaviest users as sets of product names, cut to the most purchased products.

    Both cuts are parameters of the analysis: at most ``max_users`` users, and
    the names of the ``top_products`` most purchased products. Lines are kept
    by name, so a product outside the top ones that shares a name with one of
    them counts too. A basket keeps its distinct names and needs two.
    """
    prior_orders = orders.filter(F.col("eval_set") == "prior").select("order_id", "user_id")
    users = (
        prior_orders.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "user_id")
        .limit(max_users)
        .select("user_id")
    )
    chosen_orders = prior_orders.join(F.broadcast(users), "user_id", "left_semi").select("order_id")
    return name_baskets(prior, chosen_orders, behavior, top_products)


def name_baskets(lines: DataFrame, orders: DataFrame, behavior: DataFrame, top_products: int = 300) -> DataFrame:
    """The given orders as sets of two or more names, among those of the most purchased products."""
    names = behavior.orderBy(F.desc("purchase_count"), "product_id").limit(top_products).select("product_name")
    items = behavior.select("product_id", "product_name").join(F.broadcast(names.distinct()), "product_name", "left_semi")
    lines = lines.join(items, "product_id").join(orders.select("order_id"), "order_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_name")).alias("items"))
    return baskets.filter(F.size("items") >= 2)


def _threshold(min_support: float) -> Fraction:
    return Fraction(str(min_support)).limit_denominator(10**9)


def frequent_itemsets(transactions: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Names and pairs of names whose share of transactions is at least ``min_support``, compared on whole counts.

    Pairs are counted directly. Transactions hold few different names (see
    ``basket_transactions``), so each task sends one count per pair on, however
    many baskets it has: under 45,000 for 300 names.
    """
    n = transactions.count()
    t = _threshold(min_support)
    first = transactions.select(F.posexplode("items").alias("i", "a"), "items")
    pairs = first.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
    sets = first.groupBy(F.array("a").alias("itemset")).agg(F.count(F.lit(1)).alias("transactions")).unionByName(
        pairs.groupBy(F.array_sort(F.array("a", "b")).alias("itemset")).agg(F.count(F.lit(1)).alias("transactions"))
    )
    return sets.filter(F.col("transactions") * F.lit(t.denominator) >= F.lit(t.numerator * n)).select(
        "itemset",
        F.size("itemset").alias("size"),
        "transactions",
        (F.col("transactions") / F.lit(float(max(n, 1)))).alias("support"),
    )


def association_rules(
    itemsets: DataFrame,
    n_transactions: int,
    min_confidence: float = 0.15,
    min_lift: float = 1.0,
    max_rules: int = 5000,
    sample_users: int = 20000,
    top_products: int = 300,
    min_support: float = 0.005,
) -> DataFrame:
    """Directed rules A -> C from frequent pairs, with support, confidence, lift, leverage, conviction.

    Single-item counts (at most ``top_products`` rows) are broadcast to both
    sides of every pair.
    """
    n = float(n_transactions)
    singles = itemsets.filter(F.col("size") == 1).select(F.col("itemset")[0].alias("item"), F.col("transactions").alias("c"))
    pairs = itemsets.filter(F.col("size") == 2).select(
        F.col("itemset")[0].alias("x"), F.col("itemset")[1].alias("y"), F.col("transactions").alias("cxy")
    )
    directed = pairs.select(F.col("x").alias("a"), F.col("y").alias("b"), "cxy").unionByName(
        pairs.select(F.col("y").alias("a"), F.col("x").alias("b"), "cxy")
    )
    s_a = F.broadcast(singles.select(F.col("item").alias("a"), F.col("c").alias("ca")))
    s_c = F.broadcast(singles.select(F.col("item").alias("b"), F.col("c").alias("cc")))
    # Both thresholds are compared on whole counts, so a value that equals one exactly is kept.
    conf, lifted = _threshold(min_confidence), _threshold(min_lift)
    n_pairs = F.col("cxy").cast("decimal(18,0)") * F.lit(Decimal(n_transactions * lifted.denominator))
    expected = F.col("ca").cast("decimal(12,0)") * F.col("cc").cast("decimal(12,0)") * F.lit(Decimal(lifted.numerator))
    confident = F.col("cxy") * conf.denominator >= F.col("ca") * conf.numerator
    joined = directed.join(s_a, "a").join(s_c, "b").filter(confident & (n_pairs >= expected))
    support = F.col("cxy") / F.lit(n)
    confidence = F.col("cxy") / F.col("ca")
    sc = F.col("cc") / F.lit(n)
    lift = confidence / sc
    leverage = support - (F.col("ca") / F.lit(n)) * sc
    conviction = F.when(confidence >= 1.0, F.lit(float("inf"))).otherwise((1 - sc) / (1 - confidence))
    rules = joined.select(
        F.col("a").alias("antecedent_product"),
        F.col("b").alias("consequent_product"),
        support.alias("support"),
        confidence.alias("confidence"),
        lift.alias("lift"),
        leverage.alias("leverage"),
        conviction.alias("conviction"),
    )
    top = rules.orderBy(F.desc("lift"), F.desc("support"), "antecedent_product", "consequent_product").limit(max_rules)
    return top.select(
        "antecedent_product",
        "consequent_product",
        *[F.bround(c, 6).alias(c) for c in ("support", "confidence", "lift", "leverage", "conviction")],
        F.lit(sample_users).cast("int").alias("sample_users"),
        F.lit(top_products).cast("int").alias("top_n_products_analysed"),
        F.lit(min_support).cast("double").alias("min_support_threshold"),
        F.lit(min_confidence).cast("double").alias("min_confidence_threshold"),
        F.lit(n_transactions).cast("long").alias("n_transactions"),
    )


def validate_rules(rules: DataFrame, baskets: DataFrame, min_confidence: float = 0.15, min_lift: float = 1.0) -> DataFrame:
    """How often each mined rule holds in ``baskets`` that the mining never saw.

    Only consequents that a basket really holds beside an antecedent are
    counted, so the work follows the hits and not all pairs of a basket. The
    names and rules sent along are bounded by the limits of the mining.
    """
    wanted = rules.groupBy(F.col("antecedent_product").alias("a")).agg(F.collect_set("consequent_product").alias("wanted"))
    each = baskets.select("items", F.explode("items").alias("a"))
    singles = each.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    hits = each.join(F.broadcast(wanted), "a").select("a", F.explode(F.array_intersect("items", "wanted")).alias("c"))
    joint = hits.groupBy("a", "c").agg(F.count(F.lit(1)).alias("n_joint"))

    found = (
        rules.select("antecedent_product", "consequent_product", "confidence", "lift")
        .join(singles.select(F.col("a").alias("antecedent_product"), F.col("n").alias("n_a")), "antecedent_product", "left")
        .join(singles.select(F.col("a").alias("consequent_product"), F.col("n").alias("n_c")), "consequent_product", "left")
        .join(joint.withColumnsRenamed({"a": "antecedent_product", "c": "consequent_product"}), ["antecedent_product", "consequent_product"], "left")
        .na.fill(0, ["n_a", "n_c", "n_joint"])
        .crossJoin(baskets.agg(F.count(F.lit(1)).alias("holdout_orders")))
    )
    a, c, both, n = (F.col(x).cast("decimal(12,0)") for x in ("n_a", "n_c", "n_joint", "holdout_orders"))
    conf, lifted = _threshold(min_confidence), _threshold(min_lift)
    confident = both * conf.denominator >= a * conf.numerator
    more_often = both * n * lifted.denominator >= a * c * lifted.numerator
    share = F.col("n_joint") / F.nullif("n_a", F.lit(0))
    return found.select(
        "antecedent_product",
        "consequent_product",
        "confidence",
        "lift",
        "holdout_orders",
        F.col("n_a").alias("antecedent_orders"),
        F.col("n_joint").alias("joint_orders"),
        share.alias("holdout_confidence"),
        (share / (F.nullif("n_c", F.lit(0)) / F.col("holdout_orders"))).alias("holdout_lift"),
        ((a > 0) & (c > 0) & confident & more_often).alias("holds"),
    )


def product_affinity(rules: DataFrame, products: DataFrame, k: int = 2000) -> DataFrame:
    """Strongest rules by support with names mapped to ids (the largest id per exact name)."""
    ids = products.groupBy("product_name").agg(F.max("product_id").alias("pid"))
    top = rules.orderBy(F.desc("support"), F.desc("lift"), "antecedent_product", "consequent_product").limit(k)
    a = ids.select(F.col("product_name").alias("antecedent_product"), F.col("pid").alias("antecedent_id"))
    c = ids.select(F.col("product_name").alias("consequent_product"), F.col("pid").alias("consequent_id"))
    return top.join(a, "antecedent_product", "left").join(c, "consequent_product", "left").select(
        "antecedent_product", "consequent_product", "antecedent_id", "consequent_id", "support", "confidence", "lift"
    )


def search_rules(rules: DataFrame, min_lift: float = 1.5, n: int = 50, digits: int = 3) -> DataFrame:
    return (
        rules.filter(F.col("lift") >= min_lift)
        .orderBy(F.desc("lift"), F.desc("support"), "antecedent_product", "consequent_product")
        .limit(n)
        .select(
            "antecedent_product",
            "consequent_product",
            *[F.round(c, digits).alias(c) for c in ("support", "confidence", "lift")],
        )
    )


def cross_sell(rules: DataFrame, product_name: str | None = None, k: int = 10) -> DataFrame:
    """Per antecedent, its top ``k`` consequents by lift (a per-group limit, applied before the shuffle)."""
    df = rules
    if product_name is not None:
        df = df.filter(F.lower("antecedent_product") == F.lit(product_name.lower()))
    w = Window.partitionBy("antecedent_product").orderBy(F.desc("lift"), F.desc("support"), "consequent_product")
    ranked = df.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return ranked.select(
        "antecedent_product", F.col("position").cast("int"), "consequent_product", "lift", "confidence", "support"
    )


def department_signals(behavior: DataFrame, top_rank: int = 3) -> DataFrame:
    mean_rate = F.avg(F.col("reorder_rate_pct").cast("decimal(12,2)"))
    top = F.when(F.col("popularity_rank") <= top_rank, F.struct("popularity_rank", "product_name"))
    per = behavior.groupBy("department").agg(
        F.count(F.lit(1)).alias("products"),
        F.round(F.avg(F.col("purchase_count").cast("decimal(20,0)")), 0).cast("double").alias("avg_purchases"),
        F.round(mean_rate, 2).cast("double").alias("avg_reorder_rate"),
        F.max("purchase_count").alias("max_purchases"),
        signal(mean_rate, 55, 35).alias("department_signal"),
        F.array_sort(F.collect_list(top)).alias("tops"),
    )
    names = F.array_join(F.transform("tops", lambda x: x["product_name"]), ", ")
    return per.select(
        "department",
        "products",
        "avg_purchases",
        "avg_reorder_rate",
        "max_purchases",
        "department_signal",
        F.when(F.size("tops") > 0, names).alias("top_products"),
    )


def unified_intelligence(product_recs: DataFrame, signals: DataFrame, department: str = "produce") -> DataFrame:
    """Each retail product's risk summary crossed with one basket department's signal.

    Retail and basket ids are unrelated and never joined; the department
    row (at most one) is broadcast to every product.
    """
    dept = signals.filter(F.col("department") == department).select("department", "department_signal", "avg_reorder_rate")
    p = F.col("high_risk_pct")
    u = F.col("urgent_reorders")
    sig = F.col("department_signal")
    crossed = product_recs.crossJoin(F.broadcast(dept))
    recommendation = (
        F.when((p >= 50) & (sig == "HIGH"), "URGENT")
        .when((p >= 50) & (sig == "MEDIUM"), "HIGH PRIORITY")
        .when((p >= 20) & (sig == "HIGH"), "MEDIUM PRIORITY")
        .when((u == 0) & (p < 10), "LOW PRIORITY")
        .otherwise("REVIEW")
    )
    return crossed.select(
        "product_id",
        "management_group_id",
        "first_category_id",
        "second_category_id",
        "third_category_id",
        "high_risk_pct",
        "urgent_reorders",
        F.round("avg_reorder_qty", 1).alias("avg_reorder_qty"),
        "department",
        "department_signal",
        "avg_reorder_rate",
        F.when(p >= 50, "HIGH").when(p >= 20, "MEDIUM").otherwise("LOW").alias("risk_level"),
        F.when((u >= 5) & (p >= 50), "HIGH").when((u >= 2) | (p >= 20), "MEDIUM").otherwise("LOW").alias("priority_level"),
        recommendation.alias("recommendation"),
    )


def search_unified(unified: DataFrame, risk_level: str | None = None, n: int = 100) -> DataFrame:
    df = unified if risk_level is None else unified.filter(F.col("risk_level") == risk_level)
    return (
        df.orderBy(F.desc("high_risk_pct"), "product_id")
        .limit(n)
        .select(
            "product_id", "high_risk_pct", "urgent_reorders", "risk_level", "priority_level", "recommendation", "department_signal"
        )
    )


def report_measures(behavior: DataFrame, rules: DataFrame, unified: DataFrame) -> DataFrame:
    r = rules.agg(F.count(F.lit(1)).alias("rule_count"), F.avg("lift").alias("avg_lift"), F.max("lift").alias("max_lift"))
    b = behavior.agg(
        F.count(F.lit(1)).alias("basket_products"),
        F.sum("purchase_count").alias("total_purchases"),
        F.avg("reorder_rate_pct").alias("avg_reorder_rate"),
        F.count_if(F.col("reorder_signal") == "HIGH").alias("high_signal_products"),
    )
    u = unified.agg(
        F.count(F.lit(1)).alias("unified_products"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_products"),
        F.avg("high_risk_pct").alias("avg_high_risk_pct"),
        F.count_if(F.col("priority_level") == "HIGH").alias("high_priority_products"),
    )
    return r.crossJoin(b).crossJoin(u).select(
        "rule_count",
        "avg_lift",
        "max_lift",
        "basket_products",
        "total_purchases",
        "avg_reorder_rate",
        "high_signal_products",
        "unified_products",
        "high_risk_products",
        F.when(F.col("unified_products") > 0, 100.0 * F.col("high_risk_products") / F.col("unified_products")).alias(
            "high_risk_share_pct"
        ),
        "avg_high_risk_pct",
        "high_priority_products",
    )


def basket_kpis(products: DataFrame, orders: DataFrame, prior: DataFrame, rules: DataFrame) -> DataFrame:
    """Headline basket figures; the prior reorder rate is rounded half to even from the exact ratio."""
    lines = prior.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reordered") == 1).alias("r"))
    rate = F.when(
        F.col("n") > 0,
        F.bround(F.col("r").cast("decimal(20,0)") * 100 / F.col("n").cast("decimal(20,0)"), 2).cast("double"),
    ).otherwise(F.lit(0.0))
    return (
        products.agg(F.count(F.lit(1)).alias("products"))
        .crossJoin(orders.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("orders")))
        .crossJoin(rules.agg(F.count(F.lit(1)).alias("rules")))
        .crossJoin(lines)
        .select("products", "users", "orders", "rules", rate.alias("reorder_rate_pct"))
    )
