"""Demand that stockouts hid: what a product usually sells in the hours when it was out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.operators.warehouse import KEY, SERIES

SLOTS = 24


def recovered_demand(fact: DataFrame) -> DataFrame:
    """Per fact row the sales lost in its out-of-stock hours, and the demand with them added.

    ``fact`` carries the hourly arrays of its raw rows. An hour's usual sale
    is the mean over all days of the series on which that hour was in stock.
    Hours that never were in stock add nothing and are counted apart. Rows
    without two whole arrays teach nothing and get NULL estimates.

    A series has one row a day, so its window stays small.
    """
    series = Window.partitionBy(*SERIES)
    whole = F.coalesce((F.size("hours_sale") == SLOTS) & (F.size("hours_stock_status") == SLOTS), F.lit(False))
    in_stock = F.when(whole, F.zip_with("hours_stock_status", "hours_sale", lambda s, sold: F.when(s == 0, sold)))
    rows = fact.withColumns({"whole": whole, "in_stock": in_stock})
    rows = rows.withColumn("usual", F.array(*[F.avg(F.get("in_stock", F.lit(i))).over(series) for i in range(SLOTS)]))

    # Functions over whole arrays: sums written out hour by hour are too long for the JVM to compile.
    missed = F.zip_with("hours_stock_status", "usual", lambda s, u: F.when(s == 1, F.coalesce(u, F.lit(0.0))).otherwise(0.0))
    lost = F.aggregate(missed, F.lit(0.0), lambda total, sale: total + sale)
    unknown = F.size(F.filter(F.zip_with("hours_stock_status", "usual", lambda s, u: (s == 1) & u.isNull()), lambda never: never))
    estimated = rows.withColumns({"lost_sales": F.when(F.col("whole"), lost), "unestimated_hours": F.when(F.col("whole"), unknown)})
    return estimated.select(
        *KEY,
        "sale_amount",
        "total_stockout_hours",
        "unestimated_hours",
        "lost_sales",
        (F.col("sale_amount").cast("double") + F.col("lost_sales")).alias("recovered_demand"),
    )
