"""Rollups, per-group picks and leaderboards over a small hand-built recommendations table."""

import datetime as dt

from shelfsight.operators import replenishment as rp

SCHEMA = (
    "store_id int, product_id int, dt date, actual_sales double, predicted_sales double, stockout_risk string, "
    "management_group_id int, first_category_id int, second_category_id int, third_category_id int, "
    "recommended_reorder_qty double, replenishment_priority string, risk_explanation string"
)
D1, D2 = dt.date(2024, 6, 19), dt.date(2024, 6, 20)


def _recs(spark):
    rows = [
        (1, 10, D1, 2.0, 2.0, "HIGH", 2, 1, 1, 1, 14.0, "HIGH", "x"),
        (1, 10, D2, 3.0, 2.5, "HIGH", 2, 1, 1, 1, 18.0, "HIGH", "x"),
        (1, 11, D2, 0.0, 1.0, "MEDIUM", 7, 1, 1, 1, 7.0, "MEDIUM", "x"),
        (2, 10, D2, 1.0, 0.5, "LOW", 2, 1, 1, 1, 4.0, "LOW", "x"),
        (2, 12, D1, 5.0, 1.2, "HIGH", None, 1, 1, 1, 8.0, "LOW", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_store_rollup_counts_store_product_days(spark):
    stores = {r.store_id: r for r in rp.store_recommendations(_recs(spark)).collect()}
    assert stores[1].products == 3 and stores[1].high_risk_products == 2 and stores[1].urgent_reorders == 2
    assert stores[1].high_risk_pct == 66.67 and stores[1].avg_reorder_qty == 13.0
    assert stores[2].total_sales == 6.0 and stores[2].predicted_sales == 1.7


def test_status_tiers_and_department_names(spark):
    products = rp.product_status(rp.product_recommendations(_recs(spark)))
    got = {r.product_id: (r.department, r.status, r.priority) for r in products.collect()}
    assert got[10] == ("Fresh Fruits & Berries", "Action Required", "HIGH")  # 2 of 3 rows HIGH
    assert got[11] == ("Category 7", "Good", "LOW")
    found = {r.product_id for r in rp.search_products(products, keyword="  BERRIES ").collect()}
    assert found == {10}


def test_per_group_picks(spark):
    recs = _recs(spark)
    top = rp.store_top_products(recs, pool=50, k=5).collect()
    assert [(r.store_id, r.position, r.product_id, r.dt) for r in top if r.store_id == 1] == [(1, 1, 10, D2), (1, 2, 11, D2)]
    focus = {(r.level, r.key_id): r for r in rp.focus_recommendation(recs).collect()}
    assert focus[("store", 2)].product_id == 12 and focus[("store", 2)].priority_label == "Normal"
    assert focus[("overall", None)].recommended_reorder_qty == 18.0
    counts = {r.risk: r.rows for r in rp.risk_summary_counts(recs).collect()}
    assert counts == {"HIGH": 1, "MEDIUM": 1, "LOW": 1, "TOTAL": 3}


def test_leaderboard_presets(spark):
    stores = rp.store_recommendations(_recs(spark))
    board = rp.leaderboard(stores, "stores_by_risk", k=5).collect()
    assert [(r.position, r.store_id) for r in board] == [(1, 1), (2, 2)]
    urgent = rp.leaderboard(stores, "stores_by_urgency", k=5).collect()
    assert [r.store_id for r in urgent] == [1, 2]


def test_tiers_without_members_count_zero(spark):
    stores = spark.createDataFrame([(1, "Good"), (2, "Good")], "store_id int, status string")
    products = spark.createDataFrame([(1, "Attention")], "product_id int, status string")
    got = {(r.entity, r.status): r.members for r in rp.status_tiers(stores, products).collect()}
    assert len(got) == 6 and {k: v for k, v in got.items() if v} == {("store", "Good"): 2, ("product", "Attention"): 1}
