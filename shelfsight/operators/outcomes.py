"""What followed decisions and recommendations, and the next order of every store and product.

The days around an event are joined to the fact by their full key, a fixed
number for each event, so a store with very many events is spread like its sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.replenishment import FRAME_LCM
from shelfsight.operators.warehouse import KEY, SERIES

WEEK = 7


def _days_around(events: DataFrame, day: str, offsets: list[int], fact: DataFrame) -> DataFrame:
    """Each event once for every offset in days, with the sales and stockout of that day if the fact has it."""
    days = events.withColumn("offset", F.explode(F.array(*map(F.lit, offsets)))).withColumn("on", F.date_add(day, F.col("offset")))
    sales = fact.select(*SERIES, F.col("dt").alias("on"), "sale_amount", "total_stockout_hours", "stockout_flag")
    return days.join(sales, [*SERIES, "on"], "left")


def _mean(value: Column, of: Column, days: int = 1) -> Column:
    """Unrounded mean of exact sums over the chosen rows; NULL without any."""
    return F.sum(F.when(of, value)).cast("double") / F.nullif(F.count_if(of) * F.lit(days), F.lit(0))


def decision_outcomes(decisions: DataFrame, fact: DataFrame) -> DataFrame:
    """Per decision status, mean daily sales and stockout hours in the week before and the week after.

    Only decisions with sales on all 14 days are compared; the day of the decision is in neither week.
    """
    key = ["decision_date", *SERIES, "decision_status"]
    offsets = [d for d in range(-WEEK, WEEK + 1) if d]
    days = _days_around(decisions.select(*key), "decision_date", offsets, fact)
    before = F.col("offset") < 0
    sums = {
        f"{name}_{week}": F.sum(F.when(side, F.col(column)))
        for week, side in (("before", before), ("after", ~before))
        for name, column in (("daily_sales", "sale_amount"), ("stockout_hours", "total_stockout_hours"))
    }
    each = days.groupBy(*key).agg((F.count("sale_amount") == len(offsets)).alias("whole"), *[v.alias(k) for k, v in sums.items()])
    names = ["daily_sales_before", "daily_sales_after", "stockout_hours_before", "stockout_hours_after"]
    return each.groupBy("decision_status").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if("whole").alias("comparable"),
        *[_mean(F.col(n), F.col("whole"), WEEK).alias(n) for n in names],
    )


def recommendation_backtest(recs: DataFrame, fact: DataFrame) -> DataFrame:
    """Per risk and priority, how often the product ran out in the week after, and whether the quantity was enough."""
    kind = ["stockout_risk", "replenishment_priority"]
    days = _days_around(recs.select(*KEY, *kind, "recommended_reorder_qty"), "dt", list(range(1, WEEK + 1)), fact)
    each = days.groupBy(*KEY, *kind, "recommended_reorder_qty").agg(
        (F.count("sale_amount") == WEEK).alias("whole"),
        F.count_if("stockout_flag").alias("out_days"),
        F.sum("sale_amount").alias("sold"),
    )
    whole = F.col("whole")
    share = lambda condition: 100 * _mean(condition.cast("int"), whole)
    return each.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.count_if(whole).alias("complete"),
        share(F.col("out_days") > 0).alias("stockout_pct"),
        _mean(F.col("out_days"), whole).alias("avg_stockout_days"),
        _mean(F.col("recommended_reorder_qty"), whole).alias("avg_recommended_qty"),
        _mean(F.col("sold"), whole).alias("avg_sold_qty"),
        share(F.col("sold") > F.col("recommended_reorder_qty").cast("decimal(22,4)")).alias("short_pct"),
    )


def _amount(column: str) -> Column:
    return F.greatest(F.coalesce(F.col(column).try_cast("decimal(18,4)"), F.lit(0)), F.lit(0)).cast("decimal(18,4)").alias(column)


def order_plan(features: DataFrame, stock: DataFrame, lead_times: DataFrame, as_of: str, review_days: int = WEEK) -> DataFrame:
    """The next order of every series: demand until the delivery after next, less stock on the shelf and on its way.

    ``features`` carry the exact totals of their rolling week. The last count
    with an amount on the shelf is used, and the last delivery terms with a
    valid lead time; booking errors below zero and missing amounts count as none.
    """
    day = F.lit(as_of).cast("date")
    last = features.where(F.col("dt") <= day).groupBy(*SERIES)
    demand = last.agg(F.max_by(F.struct("rolling_7_mean", "rolling_7_sum", "rolling_7_rows"), "dt").alias("week"))
    counted = stock.where((F.col("dt") <= day) & F.col("on_hand_qty").isNotNull()).groupBy(*SERIES)
    counted = counted.agg(F.max_by(F.struct("on_hand_qty", "on_order_qty"), F.struct("dt", "count_id")).alias("s"))
    shelf = counted.select(*SERIES, "s.*").select(*SERIES, _amount("on_hand_qty"), _amount("on_order_qty"))
    terms = lead_times.where((F.col("valid_from") <= day) & (F.col("lead_time_days") >= 0)).groupBy("product_id")
    terms = terms.agg(F.max_by("lead_time_days", F.struct("valid_from", "lead_time_id")).alias("lead_time_days"))

    rows = demand.join(shelf, SERIES, "left").join(terms, "product_id", "left").na.fill(0, ["lead_time_days"])
    on_hand, on_order = (F.coalesce(F.col(c), F.lit(0).cast("decimal(18,4)")) for c in ("on_hand_qty", "on_order_qty"))
    # Means of up to seven rows are whole multiples of 1/420 of a total, so the quantity is one exact division.
    mean = F.col("week.rolling_7_sum") * F.expr(f"{FRAME_LCM} div week.rolling_7_rows")
    needed = mean * (F.lit(review_days) + F.col("lead_time_days")) - F.lit(FRAME_LCM) * (on_hand + on_order)
    qty = F.bround(needed.cast("decimal(26,4)") / F.lit(FRAME_LCM).cast("decimal(3,0)"), 0).cast("double")
    return rows.select(
        *SERIES,
        F.col("week.rolling_7_mean").alias("daily_demand"),
        "lead_time_days",
        on_hand.cast("double").alias("on_hand"),
        on_order.cast("double").alias("on_order"),
        F.greatest(qty, F.lit(0.0)).alias("order_qty"),
    )
