"""Operational records: validating raw form submissions and merging them into keyed tables.

A form table is a log of changes ordered by ``seq`` and stamped with ``ts``.
Validation is a chain of column rules (first failure wins) with no Python
per row. Merging is a keyed aggregation whose per-key state keeps the first
and the last write by ``seq``: combining states is associative,
commutative and idempotent, so the result equals applying the forms one at
a time in ``seq`` order, whatever the batch split, arrival order or replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.exprs import (
    DECIMAL_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    clean_note,
    parse_form_date,
    strip_text,
    utc_date,
)
from shelfsight.sources.snapshots import merge_states

STOCK_STATUSES = ("In Stock", "Low Stock", "Out of Stock")
DECISION_STATUSES = ("APPROVED", "MODIFIED", "REJECTED", "DEFERRED")
ALERT_STATUSES = ("OPEN", "REVIEWED", "ACKNOWLEDGED", "RESOLVED")
DEFAULT_AUTHOR = "Store Operations"

INVENTORY_KEY = ["dt", "store_id", "product_id"]
INVENTORY_VALUES = ["sale_amount", "stock_status", "discount", "holiday_flag", "activity_flag", "notes"]
DECISION_KEY = ["decision_date", "store_id", "product_id"]
DECISION_VALUES = ["approved_qty", "decision_status", "decision_notes", "decided_by"]
ALERT_KEY = ["store_id", "product_id"]
ALERT_VALUES = ["alert_severity", "action_status", "resolution_notes"]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds (NULL conditions count as not failing)."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def known_ids(retail: DataFrame, col: str) -> DataFrame:
    return retail.select(F.col(col).alias(f"known_{col}")).filter(F.col(f"known_{col}").isNotNull()).distinct()


def _with_known(df: DataFrame, retail: DataFrame) -> DataFrame:
    """Left-join flags telling whether the parsed store and product ids occur in the retail panel.

    The id lists are distinct ids of the panel (stores and products, far
    smaller than the panel) and are joined by the planner's choice.
    """
    stores = known_ids(retail, "store_id")
    products = known_ids(retail, "product_id")
    out = df.join(stores, df["p_store"] == stores["known_store_id"], "left").join(
        products, df["p_product"] == products["known_product_id"], "left"
    )
    return out.withColumn(
        "ids_known", F.col("known_store_id").isNotNull() & F.col("known_product_id").isNotNull()
    ).drop("known_store_id", "known_product_id")


def _decimal_text(text: Column) -> Column:
    return text.try_cast("decimal(38,10)")


def validate_inventory_updates(forms: DataFrame, retail: DataFrame) -> DataFrame:
    """One row per stock-update form with its reject reason, or its cleaned values when accepted."""
    sale_t = strip_text(F.col("sale_amount"))
    disc_t = strip_text(F.col("discount"))
    sale = _decimal_text(sale_t)
    disc = _decimal_text(disc_t)
    parsed = forms.select(
        "seq",
        "ts",
        "dt",
        "stock_status",
        "holiday_flag",
        "activity_flag",
        "notes",
        F.col("store_id").alias("store_text"),
        F.col("product_id").alias("product_text"),
        parse_form_date(F.col("dt")).alias("p_dt"),
        strip_text(F.col("store_id")).try_cast("int").alias("p_store"),
        strip_text(F.col("product_id")).try_cast("int").alias("p_product"),
        sale_t.alias("sale_t"),
        disc_t.alias("disc_t"),
        sale.alias("p_sale"),
        disc.alias("p_disc"),
    )
    checked = _with_known(parsed, retail)
    is_int = F.col("store_text").rlike(INTEGER_TEXT_PATTERN) & F.col("product_text").rlike(INTEGER_TEXT_PATTERN)
    reason = first_failure(
        [
            ("date_missing", F.col("dt").isNull() | (strip_text(F.col("dt")) == "")),
            ("date_future", F.col("p_dt") > utc_date(F.col("ts"))),
            ("id_not_integer", ~F.coalesce(is_int, F.lit(False))),
            ("sales_not_numeric", ~F.coalesce(F.col("sale_t").rlike(DECIMAL_TEXT_PATTERN), F.lit(False))),
            ("sales_negative", F.col("p_sale") < 0),
            ("status_invalid", ~F.coalesce(F.col("stock_status").isin(*STOCK_STATUSES), F.lit(False))),
            ("discount_not_numeric", ~F.coalesce(F.col("disc_t").rlike(DECIMAL_TEXT_PATTERN), F.lit(False))),
            ("discount_out_of_range", (F.col("p_disc") < 0) | (F.col("p_disc") > 100)),
            ("date_invalid", F.col("p_dt").isNull()),
            ("unknown_id", ~F.col("ids_known")),
            ("sales_too_large", F.round(F.col("p_sale"), 2).try_cast("decimal(10,2)").isNull()),
        ]
    )
    ok = reason.isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    def flag(c: str) -> Column:
        return F.when(F.col(c).isin("1", "Yes"), 1).otherwise(0)

    return checked.select(
        "seq",
        reason.alias("reject_reason"),
        keep(F.col("p_dt")).alias("dt"),
        keep(F.col("p_store")).alias("store_id"),
        keep(F.col("p_product")).alias("product_id"),
        keep(F.round(F.col("p_sale"), 2).try_cast("decimal(10,2)")).alias("sale_amount"),
        keep(F.col("stock_status")).alias("stock_status"),
        keep(F.round(F.col("p_disc"), 2).cast("decimal(5,2)")).alias("discount"),
        keep(flag("holiday_flag")).alias("holiday_flag"),
        keep(flag("activity_flag")).alias("activity_flag"),
        keep(clean_note(F.col("notes"))).alias("notes"),
        "ts",
    )


# Keyed merge


def change_state(changes: DataFrame, key: list[str], values: list[str], first_values: tuple[str, ...] = ()) -> DataFrame:
    """Accepted forms in merge-state form: each is both the first and the last write of its key."""
    return changes.select(
        *key,
        F.struct(*[F.col(c) for c in values], F.col("ts").alias("updated_at")).alias("last"),
        F.col("seq").alias("last_seq"),
        F.struct(*[F.col(c) for c in first_values], F.col("ts").alias("created_at")).alias("first"),
        F.col("seq").alias("first_seq"),
    )


def apply_changes(state: DataFrame | None, changes: DataFrame, key: list[str], values: list[str], first_values=()) -> DataFrame:
    new = change_state(changes, key, values, first_values)
    return merge_states(new if state is None else state.unionByName(new), key)


def load_changes(validated: DataFrame, key: list[str], values: list[str], first_values=()) -> DataFrame:
    """Accepted forms merged per load and key; ``validated`` names the ``load`` of each form."""
    return apply_changes(None, accepted(validated), ["load", *key], values, first_values)


def load_report(loads: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """What each load did to its table: keys it added, keys it updated, and all keys after it.

    A key is updated only by a form of larger ``seq`` than all earlier loads
    brought. ``loads`` has one row a day, so its running total is small.
    """
    earlier = Window.partitionBy(*key).orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    seen = changes.select("load", "last_seq", F.max("last_seq").over(earlier).alias("seen"))
    counts = seen.groupBy("load").agg(
        F.count_if(F.col("seen").isNull()).alias("new_keys"), F.count_if(F.col("last_seq") > F.col("seen")).alias("updated_keys")
    )
    rows = loads.join(counts, "load", "left").na.fill(0, ["new_keys", "updated_keys"])
    total = F.sum("new_keys").over(Window.orderBy("load").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(F.col("load").cast("date").alias("load_date"), "forms", "rejected", "new_keys", "updated_keys", total.alias("total_keys"))


def inventory_table(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("first_seq").alias("update_id"),
        *INVENTORY_KEY,
        *[F.col(f"last.{c}").alias(c) for c in INVENTORY_VALUES],
        F.col("first.created_at").alias("created_at"),
        F.col("last.updated_at").alias("updated_at"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull())


def rejected(forms: DataFrame, validated: DataFrame) -> DataFrame:
    """The rejected forms as they were submitted, each with its reason."""
    reasons = validated.filter(F.col("reject_reason").isNotNull()).groupBy("seq").agg(F.min("reject_reason").alias("reject_reason"))
    return forms.join(reasons, "seq")


def upsert_inventory_updates(state: DataFrame | None, validated: DataFrame) -> DataFrame:
    """Merge accepted stock updates into the keyed state (last submission by ``seq`` wins)."""
    return apply_changes(state, accepted(validated), INVENTORY_KEY, INVENTORY_VALUES)


def flag_existing(current: DataFrame, changes: DataFrame, overwrite: bool = False) -> DataFrame:
    """Mark changes whose key is already present, or appears in an earlier change, and block them."""
    first_in_batch = changes.groupBy(*INVENTORY_KEY).agg(F.min("seq").alias("first_seq_in_batch"))
    present = current.select(*INVENTORY_KEY).distinct().withColumn("in_current", F.lit(True))
    out = changes.join(first_in_batch, INVENTORY_KEY).join(present, INVENTORY_KEY, "left")
    exists = F.coalesce(F.col("in_current"), F.lit(False)) | (F.col("seq") > F.col("first_seq_in_batch"))
    return out.select(
        "seq", *INVENTORY_KEY, exists.alias("already_exists"), (exists & F.lit(not overwrite)).alias("blocked")
    )


def _of_rows(dimension: DataFrame, top: DataFrame, key: str, label: str) -> DataFrame:
    """The dimension's rows for a few top rows, so that no more than these are sent to all executors."""
    return F.broadcast(dimension.select(key, label).join(F.broadcast(top.select(key)), key, "left_semi"))


def recent_inventory_updates(updates: DataFrame, stores: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    changed = F.coalesce("updated_at", "created_at")
    top = updates.orderBy(changed.desc(), *INVENTORY_KEY).limit(limit)
    return (
        top.join(_of_rows(stores, top, "store_id", "city_id"), "store_id", "left")
        .join(_of_rows(products, top, "product_id", "management_group_id"), "product_id", "left")
        .select(
            "dt",
            "store_id",
            "product_id",
            "city_id",
            "management_group_id",
            "sale_amount",
            "stock_status",
            "discount",
            "updated_at",
        )
    )


def inventory_update_summary(updates: DataFrame) -> DataFrame:
    return updates.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("sale_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"),
        *[
            F.count_if(F.col("stock_status") == s).alias(n)
            for s, n in zip(STOCK_STATUSES, ("in_stock", "low_stock", "out_of_stock"))
        ],
    )


# Decisions


def validate_decisions(forms: DataFrame, retail: DataFrame) -> DataFrame:
    status = F.upper(strip_text(F.col("decision_status")))
    parsed = forms.withColumn("p_store", F.col("store_id")).withColumn("p_product", F.col("product_id"))
    checked = _with_known(parsed, retail)

    def held(c: str) -> Column:
        return F.bround(F.greatest(F.col(c), F.lit(0.0)), 2).try_cast("decimal(10,2)").isNotNull() & F.col(c).isNotNull()

    reason = first_failure(
        [
            ("quantity_invalid", ~(held("approved_qty") & held("recommended_qty"))),
            ("status_invalid", ~F.coalesce(status.isin(*DECISION_STATUSES), F.lit(False))),
            ("unknown_id", ~F.col("ids_known")),
        ]
    )

    def qty(c: str) -> Column:
        return F.bround(F.greatest(F.col(c), F.lit(0.0)), 2).try_cast("decimal(10,2)")

    author = strip_text(F.col("decided_by"))
    return checked.select(
        "seq",
        "ts",
        reason.alias("reject_reason"),
        "store_id",
        "product_id",
        F.coalesce(F.col("decision_date"), utc_date(F.col("ts"))).alias("decision_date"),
        qty("recommended_qty").alias("recommended_qty"),
        qty("approved_qty").alias("approved_qty"),
        status.alias("decision_status"),
        clean_note(F.col("decision_notes")).alias("decision_notes"),
        F.when(F.coalesce(author, F.lit("")) == "", DEFAULT_AUTHOR).otherwise(author).alias("decided_by"),
    )


def upsert_decisions(state: DataFrame | None, validated: DataFrame) -> DataFrame:
    """Merge accepted decisions; the recommended quantity keeps its first value, the rest take the last."""
    return apply_changes(state, accepted(validated), DECISION_KEY, DECISION_VALUES, ("recommended_qty",))


def decision_table(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("first_seq").alias("decision_id"),
        "store_id",
        "product_id",
        "decision_date",
        F.col("first.recommended_qty").alias("recommended_qty"),
        *[F.col(f"last.{c}").alias(c) for c in DECISION_VALUES],
        F.col("first.created_at").alias("created_at"),
        F.col("last.updated_at").alias("updated_at"),
    )


def resolve_decisions(recs: DataFrame, actions: DataFrame) -> DataFrame:
    """Turn approve, modify and reject actions on a pair's latest recommendation into decision rows.

    ``actions``: store_id, product_id, decision_date, action ('approve',
    'modify', 'reject'), new_qty, reason, comment, decided_by. Approve takes
    the recommended quantity; modify needs a quantity >= 0 and a reason;
    reject takes 0 and records ``reason: comment``. Invalid actions carry
    their reject reason and no quantity.
    """
    latest = recs.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("dt", "recommended_reorder_qty"), "dt").alias("r")
    )
    joined = actions.join(latest, ["store_id", "product_id"], "left")
    act = F.lower(strip_text(F.col("action")))
    reason_t = strip_text(F.col("reason"))
    problem = first_failure(
        [
            ("no_recommendation", F.col("r").isNull()),
            ("unknown_action", ~F.coalesce(act.isin("approve", "modify", "reject"), F.lit(False))),
            ("quantity_invalid", (act == "modify") & (F.col("new_qty").isNull() | (F.col("new_qty") < 0))),
            ("reason_missing", (act == "modify") & (F.coalesce(reason_t, F.lit("")) == "")),
        ]
    )
    ok = problem.isNull()
    recommended = F.col("r.recommended_reorder_qty")
    final = F.when(act == "approve", recommended).when(act == "modify", F.col("new_qty")).when(act == "reject", F.lit(0.0))
    status = F.when(act == "approve", "APPROVED").when(act == "modify", "MODIFIED").when(act == "reject", "REJECTED")
    notes = (
        F.when(act == "modify", reason_t)
        .when(act == "reject", F.concat_ws(": ", reason_t, strip_text(F.col("comment"))))
        .otherwise(strip_text(F.col("comment")))
    )
    return joined.select(
        "store_id",
        "product_id",
        "decision_date",
        F.col("r.dt").alias("recommendation_dt"),
        act.alias("action"),
        problem.alias("reject_reason"),
        F.when(ok, status).alias("decision_status"),
        F.bround(recommended, 2).cast("decimal(10,2)").alias("recommended_qty"),
        F.when(ok, F.bround(final, 2).cast("decimal(10,2)")).alias("approved_qty"),
        F.when(ok, clean_note(notes)).alias("decision_notes"),
        F.when(F.coalesce(strip_text(F.col("decided_by")), F.lit("")) == "", DEFAULT_AUTHOR)
        .otherwise(strip_text(F.col("decided_by")))
        .alias("decided_by"),
    )


def decision_history(
    decisions: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    as_of: str,
    store: int | None = None,
    product: int | None = None,
    status: str = "ALL",
    days: int = 30,
    ascending: bool = False,
    limit: int = 100,
) -> DataFrame:
    df = decisions
    today = F.lit(as_of).cast("date")
    if store is not None:
        df = df.filter(F.col("store_id") == store)
    if product is not None:
        df = df.filter(F.col("product_id") == product)
    if status != "ALL":
        df = df.filter(F.col("decision_status") == status)
    df = df.filter(F.col("decision_date") == today if days == 0 else F.col("decision_date") >= F.date_sub(today, days))
    order = F.col("updated_at").asc() if ascending else F.col("updated_at").desc()
    top = df.orderBy(order, *DECISION_KEY).limit(limit)
    return (
        top.join(_of_rows(stores, top, "store_id", "city_id"), "store_id", "left")
        .join(_of_rows(products, top, "product_id", "management_group_id"), "product_id", "left")
        .select(
            "decision_date",
            "store_id",
            "product_id",
            "city_id",
            "management_group_id",
            "decision_status",
            "recommended_qty",
            "approved_qty",
            F.when(F.col("decision_status") == "REJECTED", F.lit(0).cast("decimal(10,2)"))
            .otherwise(F.col("approved_qty"))
            .alias("final_qty"),
            "decided_by",
            "updated_at",
        )
    )


def decision_summary(decisions: DataFrame) -> DataFrame:
    return decisions.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("decision_status") == s).alias(s.lower()) for s in DECISION_STATUSES],
        F.coalesce(F.sum("approved_qty"), F.lit(0)).cast("decimal(20,2)").alias("approved_units"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
    )


def reorder_worklist(recs: DataFrame, decisions: DataFrame, as_of: str, limit: int = 100) -> DataFrame:
    """The largest recommendations of the latest date, with today's decision or 'Pending Review'."""
    latest = F.broadcast(recs.agg(F.max("dt").alias("latest_dt")))
    rows = (
        recs.join(latest, F.col("dt") == F.col("latest_dt"))
        .orderBy(F.desc("recommended_reorder_qty"), "store_id", "product_id")
        .limit(limit)
    )
    today = decisions.filter(F.col("decision_date") == F.lit(as_of).cast("date")).select(
        "store_id", "product_id", F.col("decision_status").alias("d_status"), F.col("approved_qty").alias("d_qty")
    )
    return rows.join(today, ["store_id", "product_id"], "left").select(
        "store_id",
        "product_id",
        "dt",
        "predicted_sales",
        "stockout_risk",
        "replenishment_priority",
        "recommended_reorder_qty",
        F.coalesce("d_status", F.lit("Pending Review")).alias("decision_status"),
        F.col("d_qty").alias("approved_qty"),
    )


def worklist_totals(recs: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """One row of totals over all recommendations of the latest date, and the decisions made on ``as_of``."""
    latest = F.broadcast(recs.agg(F.max("dt").alias("latest_dt")))
    rows = recs.join(latest, F.col("dt") == F.col("latest_dt"))
    totals = rows.agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.count_if(F.col("replenishment_priority") == "HIGH").alias("urgent"),
        F.coalesce(F.sum("recommended_reorder_qty"), F.lit(0.0)).alias("units"),
    )
    today = decisions.filter(F.col("decision_date") == F.lit(as_of).cast("date"))
    return totals.crossJoin(today.agg(F.count(F.lit(1)).alias("decisions_today")))


# Alert actions


def validate_alert_actions(forms: DataFrame, retail: DataFrame) -> DataFrame:
    status = F.upper(strip_text(F.col("action_status")))
    parsed = forms.withColumn("p_store", F.col("store_id")).withColumn("p_product", F.col("product_id"))
    checked = _with_known(parsed, retail)
    reason = first_failure(
        [
            ("status_invalid", ~F.coalesce(status.isin(*ALERT_STATUSES), F.lit(False))),
            ("severity_missing", F.col("alert_severity").isNull()),
            ("unknown_id", ~F.col("ids_known")),
        ]
    )
    return checked.select(
        "seq",
        "ts",
        reason.alias("reject_reason"),
        "store_id",
        "product_id",
        "alert_severity",
        status.alias("action_status"),
        clean_note(F.col("resolution_notes")).alias("resolution_notes"),
    )


def upsert_alert_actions(state: DataFrame | None, validated: DataFrame) -> DataFrame:
    return apply_changes(state, accepted(validated), ALERT_KEY, ALERT_VALUES)


def alert_table(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("first_seq").alias("action_id"),
        *ALERT_KEY,
        *[F.col(f"last.{c}").alias(c) for c in ALERT_VALUES],
        F.col("last.updated_at").alias("updated_at"),
    )


def actionable_alerts(
    recs: DataFrame,
    actions: DataFrame,
    status: str | None = None,
    risk: str | None = None,
    priority: str | None = None,
    store: int | None = None,
    product: int | None = None,
    limit: int = 200,
) -> DataFrame:
    rows = recs.filter(F.col("stockout_risk").isin("HIGH", "MEDIUM"))
    tracked = actions.select("store_id", "product_id", F.col("action_status").alias("a_status"), F.col("alert_severity"))
    joined = rows.join(tracked, ["store_id", "product_id"], "left")
    alert_status = F.when(F.col("a_status") == "ACKNOWLEDGED", "REVIEWED").otherwise(F.coalesce("a_status", F.lit("OPEN")))
    label = (
        F.when(F.col("replenishment_priority") == "HIGH", "URGENT")
        .when(F.col("replenishment_priority") == "MEDIUM", "MONITOR")
        .when(F.col("replenishment_priority") == "LOW", "NORMAL")
    )
    df = joined.withColumn("alert_status", alert_status).withColumn("priority_label", label)
    if status is not None:
        df = df.filter(F.col("alert_status") == status)
    if risk is not None:
        df = df.filter(F.col("stockout_risk") == risk)
    if priority is not None:
        df = df.filter((F.col("replenishment_priority") == priority) | (F.col("priority_label") == priority))
    if store is not None:
        df = df.filter(F.col("store_id") == store)
    if product is not None:
        df = df.filter(F.col("product_id") == product)
    status_order = F.when(F.col("alert_status") == "OPEN", 0).when(F.col("alert_status") == "REVIEWED", 1).otherwise(2)
    risk_order = F.when(F.col("stockout_risk") == "HIGH", 0).otherwise(1)
    return (
        df.orderBy(status_order, risk_order, F.desc("recommended_reorder_qty"), F.desc("dt"), "store_id", "product_id")
        .limit(limit)
        .select(
            "store_id",
            "product_id",
            "dt",
            "stockout_risk",
            "replenishment_priority",
            "priority_label",
            "recommended_reorder_qty",
            "predicted_sales",
            "alert_status",
            "alert_severity",
        )
    )


def alerts_summary(recs: DataFrame, actions: DataFrame) -> DataFrame:
    """Counts of HIGH and MEDIUM store-days against resolved and reviewed pairs; open = the remainder."""
    r = recs.agg(
        F.count_if(F.col("stockout_risk") == "HIGH").alias("high"),
        F.count_if(F.col("stockout_risk") == "MEDIUM").alias("medium"),
    )
    a = actions.agg(
        F.count_if(F.col("action_status") == "RESOLVED").alias("resolved"),
        F.count_if(F.col("action_status").isin("REVIEWED", "ACKNOWLEDGED")).alias("reviewed"),
    )
    out = r.crossJoin(a)
    remaining = F.col("high") + F.col("medium") - F.col("resolved") - F.col("reviewed")
    return out.select("high", "medium", "resolved", "reviewed", F.greatest(remaining, F.lit(0)).alias("open_alerts"))

