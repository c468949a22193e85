"""As-of records, stage spans, return curve and nearby sellers against independent statements."""

import datetime as dt

import pytest

from compare import assert_same_rows
from conftest import sf_dir
from marketlake.plans import duckdb as expected_sql
from marketlake.plans import nearby, timelines
from marketlake.sources.tables import TrustedTables
from marketlake.specs import spec

QUERIES = {
    "seller_record_at_purchase": timelines.run_seller_record_at_purchase,
    "order_stage_history": timelines.run_order_stage_history,
    "buyer_return_curve": timelines.run_buyer_return_curve,
    "sellers_near_buyers": nearby.run_sellers_near_buyers,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_rows_match_duckdb(spark, name, folder):
    src = sf_dir(folder)
    assert_same_rows(QUERIES[name](spark, src), expected_sql.statement(name), src)


def _tables(spark, **rows):
    return TrustedTables(spark, lambda name: spark.createDataFrame(rows.get(name, []), spec(name).schema))


def test_stages_skipped_and_out_of_order(spark):
    day = lambda n: dt.datetime(2022, 3, n) if n else None
    # Made-up orders: bought, approved, shipped, delivered on these days of a month.
    times = {"plain": (1, 2, 3, 4), "late approval": (1, 4, 3, 5), "together": (1, 1, 3, None), "none": (None,) * 4}
    orders = [(k, "c", "x", *map(day, v), day(9)) for k, v in times.items()]
    spans = {}
    for r in timelines.order_stage_history(_tables(spark, shop_orders=orders)).collect():
        spans.setdefault(r[0], []).append((r[1], r[2].day, r[3] and r[3].day))
    assert {k: sorted(v, key=lambda s: s[1]) for k, v in spans.items()} == {
        "plain": [("purchased", 1, 2), ("approved", 2, 3), ("shipped", 3, 4), ("delivered", 4, None)],
        "late approval": [("purchased", 1, 3), ("shipped", 3, 5), ("delivered", 5, None)],
        "together": [("approved", 1, 3), ("shipped", 3, None)],
    }


def test_later_events_leave_records_alone(spark):
    at = lambda n: dt.datetime(2022, 3, 1, 10, n)
    # Made-up orders of one seller; two are placed in the same minute.
    orders = [(f"o{i}", "c", "x", at(m), None, None, None, at(50)) for i, m in enumerate((0, 5, 5, 9))]
    items = [(f"o{i}", 1, "p", "s", at(50), 1.0, 1.0) for i in range(4)]
    reviews = [("r0", "o0", 4, None, None, str(at(5)), None), ("r1", "o0", 1, None, None, str(at(8)), None)]
    typed = [(*r[:5], dt.datetime.fromisoformat(r[5]), None) for r in reviews]

    def records(n):
        t = _tables(spark, shop_orders=orders[:n], order_items=items[:n])
        t._cache["order_reviews"] = spark.createDataFrame(
            typed, "review_id string, order_id string, review_score int, a string, b string, review_creation_date timestamp, c timestamp"
        )
        return sorted(tuple(r)[0:1] + tuple(r)[3:] for r in timelines.seller_record_at_purchase(t).collect())

    assert records(4) == [("o0", 0, 0, None), ("o1", 1, 0, None), ("o2", 1, 0, None), ("o3", 3, 2, 2.5)]
    assert records(3) == records(4)[:3]
