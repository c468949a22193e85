"""Reports on a hand-computed five-order marketplace, and threshold and boundary cases.

All rows here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from marketlake.plans import reports as R
from marketlake.sources.tables import TrustedTables
from marketlake.specs import spec

D = dt.datetime


def _tables(spark, folder, **rows):
    """Write each table's rows (tuples over the leading columns, the rest NULL) as Parquet."""
    for name, data in rows.items():
        schema = spec(name).schema
        width = len(schema.fields)
        full = [tuple(r) + (None,) * (width - len(r)) for r in data]
        spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return TrustedTables.from_raw(spark, folder)


def _order(oid, cid, status, purchased, delivered, estimated=None):
    return (oid, cid, status, purchased, None, None, delivered, estimated)


def _item(oid, pid, sid, price, n=1):
    return (oid, n, pid, sid, None, price, 0.0)


def _payment(oid, kind, value, seq=1):
    return (oid, seq, kind, 1, value)


def _review(rid, oid, score):
    return (rid, oid, score)


def _customer(cid, state):
    return (cid, cid, "00000", "city", state)


GOLDEN = dict(
    shop_orders=[
        _order("o1", "c1", "delivered", D(2018, 1, 1, 23), D(2018, 1, 5, 1)),
        _order("o2", "c2", "delivered", D(2018, 1, 10, 10), D(2018, 2, 9, 10)),
        _order("o3", "c1", "shipped", D(2018, 2, 1, 9), None),
        _order("o4", "c2", "delivered", D(2018, 2, 5, 12), D(2018, 2, 3, 0)),
        _order("o5", "c1", "delivered", D(2018, 2, 6, 8), D(2018, 3, 9, 8)),
    ],
    customers=[_customer("c1", "SP"), _customer("c2", "RJ")],
    order_items=[
        _item("o1", "p1", "s1", 60.0),
        _item("o1", "p2", "s1", 40.0, 2),
        _item("o2", "p1", "s2", 50.0),
        _item("o3", "p3", "s2", 200.0),
        _item("o4", "p2", "s1", 30.0),
        _item("o5", "p1", "s2", 10.0),
    ],
    order_payments=[
        _payment("o1", "card", 80.0),
        _payment("o1", "voucher", 20.0, 2),
        _payment("o2", "card", 50.0),
        _payment("o3", "cash", 200.0),
        _payment("o4", "card", 30.0),
        _payment("o5", "cash", 10.0),
    ],
    order_reviews=[
        _review("r1", "o1", 5),
        _review("r2", "o1", 1),
        _review("r3", "o2", 2),
        _review("r4", "o3", 4),
        _review("r5", "o4", 3),
    ],
    products=[("p1", "livros"), ("p2", "brinquedos"), ("p3", "outros")],
    sellers=[("s1", "00000", "campinas", "SP"), ("s2", "00000", "niteroi", "RJ")],
    category_translation=[("livros", "books"), ("brinquedos", "toys")],
)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return _tables(spark, str(tmp_path_factory.mktemp("golden")), **GOLDEN)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_reports(golden):
    t = golden
    assert _rows(R.delivered_ticket_by_state(t)) == [("RJ", 40.0, 2), ("SP", 36.67, 2)]
    assert _rows(R.negative_review_rate_by_category(t, min_reviews=1)) == [
        ("books", 3, 2, 66.67),
        ("toys", 3, 1, 33.33),
    ]
    assert _rows(R.review_score_by_delivery_bucket(t)) == [
        ("4-7 days", 2, 3.0, 4, 4),
        ("15-30 days", 1, 2.0, 30, 30),
    ]
    assert _rows(R.top_sellers_by_revenue(t, min_orders=1)) == [
        ("s1", "campinas", "SP", 230.0, 2, 3.0),
        ("s2", "niteroi", "RJ", 50.0, 1, 2.0),
    ]
    assert _rows(R.monthly_category_orders(t)) == [
        ("2018-01", "books", 2),
        ("2018-01", "toys", 1),
        ("2018-02", "books", 1),
        ("2018-02", "toys", 1),
    ]
    assert _rows(R.best_selling_categories(t)) == [("books", 3), ("toys", 2)]
    assert _rows(R.ticket_by_state(t)) == [("SP", 77.5, 3), ("RJ", 40.0, 2)]
    assert _rows(R.rating_by_category(t)) == [("toys", 3.0, 3), ("books", 2.67, 3)]
    assert _rows(R.delivery_time_by_state(t)) == [("SP", 17.0, 2), ("RJ", 14.0, 2)]
    assert _rows(R.payment_methods(t)) == [
        ("card", 3, 53.33, 160.0),
        ("cash", 2, 105.0, 210.0),
        ("voucher", 1, 20.0, 20.0),
    ]
    assert _rows(R.top_category_trend_wide(t)) == [("2018-01", 2, 1), ("2018-02", 1, 1)]
    assert R.top_category_trend_wide(t).columns == ["year_month", "books", "toys"]
    assert _rows(R.seller_revenue_series(t)) == []
    assert R.top_sellers_by_revenue(t).count() == 0
    assert R.negative_review_rate_by_category(t).count() == 0


def test_delivery_bucket_bounds(spark, tmp_path):
    days = [-1, 0, 3, 4, 7, 8, 14, 15, 30, 31]
    start = D(2020, 1, 1, 12)
    orders = [_order(f"o{d}", "c", "delivered", start, start + dt.timedelta(days=d)) for d in days]
    reviews = [_review(f"r{d}", f"o{d}", 5) for d in days]
    t = _tables(spark, str(tmp_path), shop_orders=orders, order_reviews=reviews)
    got = _rows(R.review_score_by_delivery_bucket(t))
    assert got == [
        ("0-3 days", 2, 5.0, 0, 3),
        ("4-7 days", 2, 5.0, 4, 7),
        ("8-14 days", 2, 5.0, 8, 14),
        ("15-30 days", 2, 5.0, 15, 30),
        ("30+ days", 1, 5.0, 31, 31),
    ]


def test_thresholds_and_tie_break(spark, tmp_path):
    # Category A: 30 review-item rows, one with a NULL score; category B: 29 rows.
    orders, items, reviews = [], [], []
    for i in range(30):
        items.append(_item(f"a{i}", "pa", "s50", 1.0))
        reviews.append(_review(f"ra{i}", f"a{i}", None if i == 0 else (1 if i < 10 else 5)))
    for i in range(29):
        items.append(_item(f"b{i}", "pb", "s49", 1.0))
        reviews.append(_review(f"rb{i}", f"b{i}", 1))
    # An extra A order of seller s50: 30 + 20 = 50 delivered orders; s49 gets 49.
    for i in range(30, 50):
        items.append(_item(f"a{i}", "pc", "s50", 1.0))
        reviews.append(_review(f"ra{i}", f"a{i}", 4))
    for i in range(29, 49):
        items.append(_item(f"b{i}", "pc", "s49", 1.0))
        reviews.append(_review(f"rb{i}", f"b{i}", 4))
    for oid in {r[0] for r in items}:
        orders.append(_order(oid, "c", "delivered", D(2021, 5, 1), D(2021, 5, 3)))
    # A review whose order has items but no orders row: counted by R2, not by R8.
    items.append(_item("ghost", "pa", "s50", 1.0))
    reviews.append(_review("rg", "ghost", 1))
    t = _tables(
        spark,
        str(tmp_path),
        shop_orders=orders,
        order_items=items,
        order_reviews=reviews,
        products=[("pa", "a"), ("pb", "b"), ("pc", "c")],
        category_translation=[("a", "A"), ("b", "B"), ("c", "C")],
        sellers=[("s50", "0", "x", "SP"), ("s49", "0", "y", "SP")],
    )
    neg = _rows(R.negative_review_rate_by_category(t))
    # A: 31 rows (30 + ghost), negatives = 9 (scores 1) + ghost = 10; NULL only in the total.
    assert ("A", 31, 10, 32.26) in neg and all(r[0] != "B" for r in neg)
    rating = {r[0]: r for r in _rows(R.rating_by_category(t))}
    assert rating["A"][2] == 30
    sellers = _rows(R.top_sellers_by_revenue(t))
    assert [r[0] for r in sellers] == ["s50"] and sellers[0][4] == 50
    top1 = _rows(R.best_selling_categories(t, k=1))
    assert top1 == [("C", 40)]
    tie = _rows(R.best_selling_categories(t, k=2))
    assert tie == [("C", 40), ("A", 31)]


def test_equal_metric_at_cut_goes_to_smaller_key(spark, tmp_path):
    items = [_item("o1", "py", "s", 1.0), _item("o2", "px", "s", 1.0), _item("o3", "pz", "s", 1.0)]
    t = _tables(
        spark,
        str(tmp_path),
        order_items=items,
        products=[("px", "x"), ("py", "y"), ("pz", None)],
        category_translation=[("x", "X"), ("y", "Y")],
    )
    assert _rows(R.best_selling_categories(t, k=1)) == [("X", 1)]
