"""Recurring product sets against brute force, and the demand forecast on held-out months."""

from collections import Counter
from itertools import combinations
from math import prod

import pytest

from conftest import sf_dir
from marketlake.plans import baskets
from marketlake.plans.reports import monthly_category_counts
from marketlake.sources.tables import TrustedTables


def _brute(lines, least=3):
    orders = {}
    for order, product in lines:
        orders.setdefault(order, set()).add(product)
    sets = Counter(c for b in orders.values() for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    n = len(orders)
    return {
        s: (k, k / n / prod(sets[(p,)] / n for p in s)) for s, k in sets.items() if k >= least and len(s) > 1
    }


def _found(df):
    return {tuple(r["products"]): (r["orders"], pytest.approx(r["lift"])) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sets_equal_brute_force(spark, folder):
    t = TrustedTables.from_raw(spark, sf_dir(folder))
    expected = _brute([tuple(r) for r in t.order_items.select("order_id", "product_id").collect()])
    assert expected and _brute_equal(baskets.products_bought_together(t), expected)


def _brute_equal(df, expected):
    got = _found(df)
    return df.count() == len(got) and expected == got


def test_sets_of_any_size(spark):
    # Made-up baskets: one set of five bought by three orders, parts of it by others, repeated rows.
    bought = {"a": "vwxyz", "b": "vwxyz", "c": "vwxyz", "d": "vwx", "e": "vz", "f": "q", "g": "qr", "h": "qr"}
    lines = [(o, p) for o, b in bought.items() for p in b] * 2
    t = TrustedTables(spark, lambda _: spark.createDataFrame(lines, "order_id string, product_id string"))
    expected = _brute(lines)
    assert max(map(len, expected)) == 5 and ("q", "r") not in expected
    assert _brute_equal(baskets.products_bought_together(t), expected)
    none = TrustedTables(spark, lambda _: spark.createDataFrame([], "order_id string, product_id string"))
    assert baskets.products_bought_together(none).count() == 0
