"""Chart series read from published reports equal those computed from the tables."""

from conftest import sf_dir
from marketlake.plans import dashboard as D
from marketlake.plans import reports as R


def test_feed_equals_reports_and_reads_refined_folders_only(spark):
    src = sf_dir("sf0.01")
    feed = D.run_refined_dashboard_feed(spark, src)
    assert all("/refined/" in path for path in feed.inputFiles())
    points = {}
    for r in sorted(feed.collect(), key=lambda r: (r.chart, r.series, r.position)):
        points.setdefault((r.chart, r.series), []).append((r.label, r.value))
    bars = R.run_delivered_ticket_by_state(spark, src).collect()
    assert points["q1_ticket_por_estado", "avg_ticket"] == [(r.customer_state, r.avg_ticket) for r in bars]
    buckets = R.run_review_score_by_delivery_bucket(spark, src).collect()
    assert points["q3_entrega_vs_score", "avg_review_score"] == [(r.delivery_bucket, r.avg_review_score) for r in buckets]
    sellers = R.run_seller_revenue_series(spark, src).collect()
    assert points.get(("q4_top_vendedores", "total_revenue"), []) == [tuple(r) for r in sellers]
    trend = {}
    for r in R.run_top_category_trend(spark, src).collect():
        trend.setdefault((D.TREND_CHART, r.category), []).append((r.year_month, r.total_orders))
    assert {k: v for k, v in points.items() if k[0] == D.TREND_CHART} == trend
    wide = D.run_top_category_trend_wide(spark, src).collect()
    assert {(D.TREND_CHART, c): [(r.year_month, r[c]) for r in wide] for c in wide[0].asDict() if c != "year_month"} == trend
