"""Hot keys: one customer with a third of all lines, one product in most baskets.

Results of the skew-spreading operators must equal a plain Python count
over the same made-up rows, whatever the partitioning.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketflow.operators import behaviour, kpis


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up lines: user u0 places a third of them; product p0 is in most baskets.
    rng = random.Random(7)
    rows = []
    order = 0
    while len(rows) < 6000:
        order += 1
        user = "u0" if rng.random() < 0.34 else f"u{rng.randint(1, 60)}"
        products = {"p0"} if rng.random() < 0.8 else set()
        products |= {f"p{rng.randint(1, 40)}" for _ in range(rng.randint(1, 6))}
        for pos, p in enumerate(sorted(products), start=1):
            rows.append((str(order), user, p, pos, rng.randint(0, 1)))
    fact = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, add_to_cart_order int, reordered int")
    products = spark.createDataFrame(
        [(f"p{i}", f"name{i % 25}", f"aisle{i % 5}", "big" if i % 3 else f"dept{i % 2}") for i in range(41)],
        "product_id string, product_name string, aisle_name string, department_name string",
    )
    return rows, fact.repartition(3), products


def test_user_favourites_under_skew(skewed):
    rows, fact, _ = skewed
    counts = defaultdict(Counter)
    for _, user, product, _, _ in rows:
        counts[user][product] += 1
    expected = set()
    for user, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected |= {(user, i + 1, p, n) for i, (p, n) in enumerate(ranked)}
    got = {tuple(r) for r in behaviour.user_favourites(fact).collect()}
    assert got == expected


def test_top_products_per_department_under_skew(skewed):
    rows, fact, products = skewed
    dim = {r.product_id: r for r in products.collect()}
    counts = defaultdict(Counter)
    for _, _, product, _, _ in rows:
        d = dim[product]
        counts[d.department_name][d.product_name] += 1
    expected = set()
    for dept, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        expected |= {(dept, i + 1, name, n) for i, (name, n) in enumerate(ranked)}
    got = {tuple(r) for r in behaviour.top_products_per_department(fact, products).collect()}
    assert got == expected


def test_line_counts_by_name_under_skew(skewed):
    rows, fact, products = skewed
    dim = {r.product_id: r.product_name for r in products.collect()}
    expected = Counter(dim[p] for _, _, p, _, _ in rows)
    got = {r.product_name: r.total_orders for r in kpis.lines_by_product_attribute(fact, products, "product_name").collect()}
    assert got == dict(expected)


def test_customer_profile_under_skew(skewed):
    rows, fact, _ = skewed
    orders = fact.select("user_id", F.lit(None).cast("int").alias("days_since_prior_order"))
    got = {r.user_id: (r.orders, r.lines) for r in behaviour.customer_reorder_profile(fact, orders).collect()}
    lines = Counter(u for _, u, _, _, _ in rows)
    order_sets = defaultdict(set)
    for o, u, _, _, _ in rows:
        order_sets[u].add(o)
    assert got == {u: (len(order_sets[u]), lines[u]) for u in lines}
    assert lines["u0"] > len(rows) / 4
