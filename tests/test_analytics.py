"""Headline and category figures by hand, and plans that count ids on summaries."""

from decimal import Decimal

from shelfsight.operators import analytics

FACT = "store_id int, product_id int, dt string, sale_amount decimal(12,4), total_stockout_hours int, stockout_flag boolean"
PATHS = "product_id int, management_group_id int, first_category_id int, second_category_id int, third_category_id int"


def _fact(spark):
    rows = [(1, 10, "a", "2", 3, True), (1, 10, "b", "0", 0, False), (1, 11, "a", "1.005", 0, False), (2, 10, "c", "4", 1, True)]
    return spark.createDataFrame([(s, p, d, Decimal(a), h, f) for s, p, d, a, h, f in rows], FACT)


def test_overall_kpis_by_hand(spark):
    (r,) = analytics.overall_kpis(_fact(spark)).collect()
    assert (r.observations, r.stores, r.products, r.store_product_pairs, r.days) == (4, 2, 2, 3, 3)
    assert (str(r.total_sales), str(r.average_daily_sales), r.total_stockout_hours, r.stockout_rate_pct, r.zero_sales_observations) == ("7.01", "1.7513", 4, 50.0, 1)


def test_category_performance_by_hand(spark):
    products = spark.createDataFrame([(10, 1, 2, 3, 4), (11, 1, 2, 3, 5)], PATHS)
    rows = analytics.category_performance(_fact(spark), products)
    found = {(r.level, r.category_id): (r.products, r.stores, r.observations, str(r.total_sales), r.stockout_rate_pct) for r in rows.collect()}
    whole = (2, 2, 4, "7.01", 50.0)
    assert found == {
        ("management_group", 1): whole, ("first_category", 2): whole, ("second_category", 3): whole,
        ("third_category", 4): (1, 2, 3, "6.00", 66.67), ("third_category", 5): (1, 1, 1, "1.01", 0.0),
    }


def test_no_fact_row_is_copied(spark):
    fact, products = _fact(spark), spark.createDataFrame([(10, 1, 2, 3, 4)], PATHS)
    for frame in (analytics.overall_kpis(fact), analytics.category_performance(fact, products)):
        lines = frame._jdf.queryExecution().optimizedPlan().toString().splitlines()
        copies = [i for i, line in enumerate(lines) if "Expand" in line or "Generate" in line]
        sums = [i for i, line in enumerate(lines) if "Aggregate [store_id" in line]
        assert copies and max(copies) < max(sums)
