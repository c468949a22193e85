"""Physical-plan properties the reports rely on at scale, and results that do not depend on
how the data is partitioned."""

import pytest

from conftest import sf_dir
from marketlake.plans import analytics as A
from marketlake.plans import reports as R
from marketlake.sources.tables import TrustedTables


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_pushed_and_columns_pruned(spark):
    df = R.run_delivered_ticket_by_state(spark, sf_dir("sf0.01"))
    plan = _plan(df)
    assert (
        "PushedFilters: [IsNotNull(order_status), IsNotNull(order_id), IsNotNull(customer_id), "
        "EqualTo(order_status,delivered)]"
    ) in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string>" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:double>" in plan
    assert "TakeOrderedAndProject" in plan


def test_no_broadcast_is_forced(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (R.run_rating_by_category, A.run_state_shipping_flows, A.run_buyer_seller_distance_by_state):
            plan = fn(spark, sf_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin" not in plan and "BroadcastNestedLoopJoin" not in plan
            assert "CartesianProduct" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "fn",
    [
        R.run_top_sellers_by_revenue,
        R.run_negative_review_rate_by_category,
        A.run_category_pair_cooccurrence,
        A.run_buyer_cohort_retention,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, fn):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(sorted(tuple(r) for r in fn(spark, sf_dir("odd")).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]


def test_repartitioned_sources_give_same_report(spark):
    t = TrustedTables.from_raw(spark, sf_dir("odd"))
    scattered = TrustedTables(spark, lambda name: t.read(name).repartition(13))
    assert sorted(map(tuple, R.rating_by_category(t).collect())) == sorted(
        map(tuple, R.rating_by_category(scattered).collect())
    )
