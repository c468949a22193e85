"""What was true at a moment: a seller's record at each purchase, the stage an order was in,
and how long buyers take to come back.

Nothing here looks at rows dated later than the moment it describes. Each function takes
``TrustedTables`` and returns a lazy DataFrame; ``run_<name>`` wrappers take
``(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.current_state import current_rows
from marketlake.sources.tables import TrustedTables

#: Stages of an order, in order, and the time at which each is reached.
STAGES = (
    ("purchased", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("shipped", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
)


def _purchases(t: TrustedTables) -> DataFrame:
    """(order_id, purchased_at): the earliest known purchase time of each order."""
    return (
        t.shop_orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("purchased_at"))
    )


def _hour(at: str) -> Column:
    return F.date_trunc("HOUR", F.col(at)).cast("timestamp_ntz")


def seller_record_at_purchase(t: TrustedTables) -> DataFrame:
    """Per order and seller: the seller's earlier orders, and earlier reviews with their mean score.

    Orders and reviews are events in their seller's history. Only events strictly before the
    purchase count, so equal times don't see each other. A review of an order with several
    sellers is an event of each. Sums run within the hour of the purchase and are added to the
    totals of all earlier hours, so a seller with a tenth of all items is never one task's work.
    Orders without a purchase time give no row, but their reviews count.
    """
    sold = t.order_items.select("order_id", "seller_id").distinct()
    placed = sold.join(_purchases(t), "order_id").select(
        "seller_id", F.col("purchased_at").alias("at"), "order_id",
        F.lit(1).alias("order"), F.lit(0).alias("review"), F.lit(0).alias("score"),
    )
    scored = (
        t.order_reviews.filter("review_score IS NOT NULL AND review_creation_date IS NOT NULL")
        .distinct()
        .select("order_id", "review_score", F.col("review_creation_date").cast("timestamp_ntz").alias("at"))
    )
    reviewed = sold.join(scored, "order_id").select(
        "seller_id", "at", F.lit(None).cast("string").alias("order_id"),
        F.lit(0).alias("order"), F.lit(1).alias("review"), F.col("review_score").alias("score"),
    )
    events = placed.unionByName(reviewed).withColumn("hour", _hour("at"))
    counted = ("order", "review", "score")

    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    before = (
        Window.partitionBy("seller_id", "hour")
        .orderBy(F.timestamp_diff("MICROSECOND", epoch, F.col("at")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    within = events.select("*", *(F.sum(c).over(before).alias(f"{c}_within") for c in counted))
    earlier = Window.partitionBy("seller_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        events.groupBy("seller_id", "hour")
        .agg(*(F.sum(c).alias(c) for c in counted))
        .select("seller_id", "hour", *(F.sum(c).over(earlier).alias(f"{c}_earlier") for c in counted))
    )
    total = {c: F.coalesce(f"{c}_within", F.lit(0)) + F.coalesce(f"{c}_earlier", F.lit(0)) for c in counted}
    return (
        within.filter("order = 1")
        .join(hours, ["seller_id", "hour"])
        .select(
            "order_id",
            "seller_id",
            F.col("at").alias("purchased_at"),
            total["order"].alias("earlier_orders"),
            total["review"].alias("earlier_reviews"),
            F.when(total["review"] > 0, total["score"] / total["review"]).alias("mean_score"),
        )
    )


def order_stage_history(t: TrustedTables) -> DataFrame:
    """One row per order and stage that it was in for some time, with the span.

    A stage begins at its own time and ends when any further stage begins; one that begins at
    that moment or later was skipped. The last stage has no end. An order without any of these
    times has no row. Each current order row unfolds on its own, without a shuffle.
    """
    spans = []
    for i, (stage, begins) in enumerate(STAGES):
        later = [F.col(c) for _, c in STAGES[i + 1 :]]
        ends = F.least(*later) if len(later) > 1 else later[0] if later else F.lit(None).cast("timestamp_ntz")
        spans.append(F.struct(F.lit(stage).alias("stage"), F.col(begins).alias("valid_from"), ends.alias("valid_to")))
    return (
        current_rows(t.shop_orders)
        .select("order_id", F.inline(F.array(*spans)))
        .filter("valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def buyer_return_curve(t: TrustedTables) -> DataFrame:
    """Share of buyers who have bought again after so many days, by the product-limit estimate.

    A buyer with one order is followed until the latest purchase date of all buyers and then
    leaves the buyers at risk without counting as lost. Buyers are first reduced to one row per
    first date and days until the return; the curve is built from those, whose number the
    calendar bounds.
    """
    buyers = t.customers.select("customer_id", "customer_unique_id").distinct()
    orders = t.shop_orders.select("order_id", "customer_id").distinct()
    dates = (
        orders.join(_purchases(t), "order_id")
        .join(buyers, "customer_id")
        .select("customer_unique_id", "order_id", F.to_date("purchased_at").alias("date"))
        .distinct()
        .groupBy("customer_unique_id", "date")
        .agg(F.count("*").alias("orders"))
    )
    firsts = dates.groupBy("customer_unique_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.min_by("orders", "date").alias("on_first")
    )
    seconds = (
        dates.join(firsts.select("customer_unique_id", "first"), "customer_unique_id")
        .filter("date > first")
        .groupBy("customer_unique_id")
        .agg(F.min("date").alias("second"))
    )
    returned_after = F.when(F.col("on_first") > 1, 0).otherwise(F.datediff("second", "first"))
    groups = (
        firsts.join(seconds, "customer_unique_id", "left")
        .groupBy("first", returned_after.alias("returned_after"))
        .agg(F.count("*").alias("buyers"), F.max("last").alias("last"))
    )
    everyone = Window.partitionBy(F.lit(0))
    times = (
        groups.withColumn("latest", F.max("last").over(everyone))
        .groupBy(F.coalesce("returned_after", F.datediff("latest", "first")).alias("days"))
        .agg(F.sum("buyers").alias("buyers"), F.sum(F.when(F.col("returned_after").isNotNull(), F.col("buyers"))).alias("returned"))
    )
    onward = everyone.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = everyone.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        times.withColumn("at_risk", F.sum("buyers").over(onward))
        .filter("returned > 0")
        .select(
            "days", "at_risk", "returned",
            (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)).alias("share_returned"),
        )
    )


def _trusted(spark: SparkSession, source_dir: str) -> TrustedTables:
    return TrustedTables.from_raw(spark, source_dir)


def run_seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_record_at_purchase(_trusted(spark, source_dir))


def run_order_stage_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_stage_history(_trusted(spark, source_dir))


def run_buyer_return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyer_return_curve(_trusted(spark, source_dir))
