"""Pairs of products in orders of any size."""

from collections import Counter
from itertools import combinations

import pytest

from goldleaf.plans import baskets
from goldleaf.plans.baskets import product_pair_co_purchase


@pytest.mark.parametrize("block", [4, 500])
def test_pairs_of_small_and_large_orders(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    orders = {"one": ["a"], "four": ["a", "b", "c", "é"], "large": [f"p{i}" for i in range(23)] + ["a", "b"], "again": ["b", "a", "A ", "p3", "p4"], "none": [None, " "]}
    rows = [(order, product) for order, products in orders.items() for product in products + products[:1]]
    sales = spark.createDataFrame(rows, "sales_order_num string, sales_product_key string")
    expected = Counter()
    for products in orders.values():
        expected.update(combinations(sorted({p.strip().upper() for p in products if p and p.strip()}), 2))
    for least in (1, 2):
        found = {(r.product_a, r.product_b): r.orders for r in product_pair_co_purchase(sales, least).collect()}
        assert found == {pair: n for pair, n in expected.items() if n >= least}
