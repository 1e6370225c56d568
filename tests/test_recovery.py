"""Hidden demand is what a series usually sells in the hours that it was out of stock."""

from shelfsight.operators import recovery

SCHEMA = "store_id int, product_id int, dt date, sale_amount decimal(12,4), total_stockout_hours int, hours_sale array<double>, hours_stock_status array<int>"


def test_lost_sales_are_the_usual_sales_of_the_missing_hours(spark):
    rest = [0.0] * 22
    rows = [
        ("2024-06-01", 6.0, 0, [2.0, 4.0, *rest], [0, 0] + [0] * 22),
        ("2024-06-02", 8.0, 0, [4.0, 4.0, *rest], [0, 9] + [0] * 22),  # 9 is neither in nor out of stock
        ("2024-06-03", 1.0, 2, [0.0, 0.0, *rest], [1, 1] + [0] * 22),
        ("2024-06-04", 1.0, 1, [1.0], [1]),  # not a whole day of hours
        ("2024-06-05", 1.0, 0, None, [0] * 24),
    ]
    fact = spark.createDataFrame([(1, 1, *r) for r in rows] + [(2, 1, "2024-06-01", 0.0, 24, [0.0] * 24, [1] * 24)],
                                 SCHEMA.replace("dt date", "dt string").replace("decimal(12,4)", "double"))
    found = {(r.store_id, r.dt): (r.lost_sales, r.unestimated_hours, r.recovered_demand) for r in recovery.recovered_demand(fact).collect()}
    assert found == {
        (1, "2024-06-01"): (0.0, 0, 6.0),
        (1, "2024-06-02"): (0.0, 0, 8.0),
        (1, "2024-06-03"): (3.0 + 4.0, 0, 8.0),
        (1, "2024-06-04"): (None, None, None),
        (1, "2024-06-05"): (None, None, None),
        (2, "2024-06-01"): (0.0, 24, 0.0),  # never in stock, so nothing to go by
    }


def test_expressions_do_not_grow_with_the_hours(spark):
    fact = spark.createDataFrame([], SCHEMA)
    plan = recovery.recovered_demand(fact)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CASE WHEN") < recovery.SLOTS
