"""Itemsets and rules agree with brute-force counting; line loading keeps one row per key."""

import itertools
import math
from collections import Counter
from fractions import Fraction

import pytest

from shelfsight.operators import basket


def _transactions(spark, baskets):
    return spark.createDataFrame([(i, sorted(set(b))) for i, b in enumerate(baskets)], "order_id long, items array<string>")


BASKETS = [
    ["milk", "bread", "eggs"],
    ["milk", "bread"],
    ["milk", "eggs"],
    ["bread", "eggs", "jam"],
    ["milk", "bread", "jam"],
    ["Milk", "bread"],  # names compare exactly, case included
    ["eggs", "jam"],
    ["milk", "bread", "eggs", "jam"],
]


def test_frequent_itemsets_match_brute_force(spark):
    min_support = 0.25
    got = {tuple(r.itemset): (r.size, r.transactions) for r in basket.frequent_itemsets(_transactions(spark, BASKETS), min_support).collect()}
    counts = Counter()
    for b in BASKETS:
        items = sorted(set(b))
        for k in (1, 2):
            counts.update(itertools.combinations(items, k))
    n = len(BASKETS)
    want = {s: (len(s), c) for s, c in counts.items() if Fraction(c, n) >= Fraction(1, 4)}
    assert got == want


def test_rules_metrics_by_hand(spark):
    tx = _transactions(spark, BASKETS)
    n = tx.count()
    sets = basket.frequent_itemsets(tx, 0.25)
    rules = {(r.antecedent_product, r.consequent_product): r for r in basket.association_rules(sets, n, 0.15, 0.0).collect()}
    single = Counter(i for b in BASKETS for i in set(b))
    pair = sum(1 for b in BASKETS if {"milk", "bread"} <= set(b))
    r = rules[("milk", "bread")]
    conf = pair / single["milk"]
    assert r.support == round(pair / n, 6)
    assert r.confidence == pytest.approx(conf, abs=1e-6)
    assert r.lift == pytest.approx(conf / (single["bread"] / n), abs=1e-6)
    assert r.leverage == pytest.approx(pair / n - single["milk"] * single["bread"] / n / n, abs=1e-6)
    assert all(a != c for a, c in rules)
    assert all(0 <= x.support <= 1 and 0 <= x.confidence <= 1 and x.lift > 0 for x in rules.values())


def test_conviction_is_infinite_at_full_confidence(spark):
    tx = _transactions(spark, [["a", "b"], ["a", "b"], ["b", "c"], ["c", "d"]])
    rules = {(r.antecedent_product, r.consequent_product): r for r in basket.association_rules(basket.frequent_itemsets(tx, 0.25), 4, 0.15, 0.0).collect()}
    assert math.isinf(rules[("a", "b")].conviction)


def test_loaded_lines_and_resume_are_idempotent(spark):
    schema = "order_id long, product_id int, add_to_cart_order short, reordered short"
    lines = spark.createDataFrame(
        [(1, 5, 2, 1), (1, 5, 2, 1), (1, 5, 1, 2), (1, 5, 1, 0), (2, 6, 3, 0), (3, 7, 1, 1)], schema
    )
    loaded = {(r.order_id, r.product_id): (r.add_to_cart_order, r.reordered) for r in basket.loaded_lines(lines).collect()}
    assert loaded == {(1, 5): (1, 0), (2, 6): (3, 0), (3, 7): (1, 1)}
    current = spark.createDataFrame([(2, 6, 99, 1)], schema)
    once = basket.append_missing(current, lines)
    twice = basket.append_missing(once, lines)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {(r.order_id, r.product_id): r.add_to_cart_order for r in once.collect()}[(2, 6)] == 99


def test_baskets_are_cut_by_product_name(spark):
    """A product outside the most purchased ones counts when it shares a name with one of them."""
    behavior = spark.createDataFrame(
        [(1, "Milk", 9), (2, "Bread", 8), (3, "Milk", 1), (4, "Rice", 1)], "product_id int, product_name string, purchase_count long"
    )
    orders = spark.createDataFrame([(10, 1, "prior"), (11, 1, "prior")], "order_id long, user_id long, eval_set string")
    prior = spark.createDataFrame([(10, 3), (10, 2), (10, 4), (11, 1), (11, 3)], "order_id long, product_id int")
    got = basket.basket_transactions(prior, orders, behavior, top_products=2).collect()
    assert [(r.order_id, r["items"]) for r in got] == [(10, ["Bread", "Milk"])]


def test_a_lift_of_exactly_one_is_kept(spark):
    tx = _transactions(spark, [["a", "b"]] * 3 + [["a", "c"]] * 3 + [["b", "d"]] * 3 + [["c", "d"]] * 3)
    rules = basket.association_rules(basket.frequent_itemsets(tx, 0.1), 12, 0.5, 1.0).collect()
    assert len(rules) == 8 and all(r.lift == 1.0 for r in rules)


def test_rules_are_tried_on_unseen_baskets(spark):
    rules = spark.createDataFrame(
        [("milk", "bread", 0.5, 1.2), ("jam", "eggs", 0.9, 2.0), ("tea", "milk", 0.4, 1.1)],
        "antecedent_product string, consequent_product string, confidence double, lift double",
    )
    found = {r.antecedent_product: r for r in basket.validate_rules(rules, _transactions(spark, BASKETS)).collect()}
    milk, jam, tea = found["milk"], found["jam"], found["tea"]
    # "milk" is in 5 of 8 baskets, "bread" in 6, both in 4
    assert (milk.holdout_orders, milk.antecedent_orders, milk.joint_orders, milk.holds) == (8, 5, 4, True)
    assert milk.holdout_lift == pytest.approx(4 / 5 / (6 / 8))
    assert (jam.antecedent_orders, jam.joint_orders, jam.holds) == (4, 3, True)
    assert (tea.antecedent_orders, tea.joint_orders, tea.holdout_confidence, tea.holdout_lift, tea.holds) == (0, 0, None, None, False)
    none = basket.validate_rules(rules, _transactions(spark, [])).collect()
    assert {(r.holdout_orders, r.holds) for r in none} == {(0, False)}


def test_lines_are_dealt_out_before_any_sort(spark):
    lines = spark.range(100).selectExpr(*[f"cast(id % {n} as int) {c}" for n, c in ((50, "order_id"), (7, "product_id"), (5, "add_to_cart_order"), (2, "reordered"))])
    plan = basket.loaded_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange") :]


def test_reports_count_rows_and_known_keys(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, None), (None, None), (None, None)], "order_id int, product_id int")
    assert tuple(basket.ingest_report("t", rows, rows, ["order_id"]).first()) == ("t", 5, 5, 1)
    assert tuple(basket.ingest_report("t", rows, rows, ["order_id", "product_id"]).first()) == ("t", 5, 5, 3)
    assert tuple(basket.ingest_report("t", rows, rows.limit(0), ["order_id"]).first()) == ("t", 5, 0, 0)
