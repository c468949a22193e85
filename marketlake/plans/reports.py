"""The marketplace reports: spending by state, category ratings and sales, delivery time
versus satisfaction, seller revenue, payment methods and monthly category series.

Every report is a function of ``TrustedTables`` returning a lazy DataFrame, plus a
``run_<report>(spark, source_dir)`` wrapper that cleans the source tables on read.

Row grain is part of the meaning: joins multiply rows, and the reports keep that (an order
with two reviews counts each of its items twice; a split payment gives two values to
average). Where a join is many-to-many (reviews x items), each side is first collapsed to one
row per ``order_id`` carrying counts and sums as weights; the weighted sums equal the sums over
the joined rows, but no order can blow up into a product of its rows, and hot keys are
pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numeric import cents, mean_cents, percent, round_cents, round_ratio
from marketlake.functions.timeutil import calendar_days, elapsed_days, year_month
from marketlake.operators.topk import top_k
from marketlake.session import ensure_checkpoint_dir
from marketlake.sources.tables import TrustedTables

# Delivery-time buckets: (label, first day, last day); the last bucket is open-ended.
DELIVERY_BUCKETS = (
    ("0-3 days", 0, 3),
    ("4-7 days", 4, 7),
    ("8-14 days", 8, 14),
    ("15-30 days", 15, 30),
    ("30+ days", 31, None),
)


def _trusted(spark: SparkSession, source_dir: str) -> TrustedTables:
    return TrustedTables.from_raw(spark, source_dir)


def product_categories(t: TrustedTables) -> DataFrame:
    """(product_id, category): the English name of each product's category.

    Exact text match on the category name: case, spaces and Unicode form matter. Products
    with NULL or untranslated categories drop out. The translation table is tiny (one row
    per category), so Spark broadcasts it on its own size estimate.
    """
    tr = t.category_translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category")
    )
    return (
        t.products.select("product_id", "product_category_name")
        .join(tr, "product_category_name")
        .select("product_id", "category")
    )


def _reviews_per_order(t: TrustedTables) -> DataFrame:
    """One row per order_id: review rows, sum and count of non-NULL scores."""
    return t.order_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )


# ---------------------------------------------------------------------------------------
# Spark reports
# ---------------------------------------------------------------------------------------


def ticket_sums(t: TrustedTables, status: str | None = "delivered") -> DataFrame:
    """Payment cents, payment rows and distinct orders per customer state.

    Payments are reduced to (cents, rows) per order inside the order shuffle that the join to
    orders needs anyway (no shuffle at all when both tables are bucketed by order), then the
    joined rows move to the customer join. Each reduced row meets every matching order row
    and customer row, so the mean is still over the joined payment rows.
    """
    orders = t.shop_orders
    if status is not None:
        orders = orders.filter(F.col("order_status") == F.lit(status))
    payments = t.order_payments.groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("_c"), F.count("payment_value").alias("_n")
    )
    joined = (
        orders.select("order_id", "customer_id")
        .join(payments, "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
    )
    return joined.groupBy("customer_state").agg(
        F.sum("_c").alias("_cents"),
        F.sum("_n").alias("_n"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def ticket_ranking(sums: DataFrame, k: int = 10) -> DataFrame:
    """The top states by mean payment, from :func:`ticket_sums`."""
    ranked = sums.select(
        "customer_state",
        mean_cents("_cents", "_n").alias("avg_ticket"),
        "total_orders",
    )
    return top_k(ranked, "avg_ticket", ["customer_state"], k)


def delivered_ticket_by_state(t: TrustedTables, status: str = "delivered", k: int = 10) -> DataFrame:
    """Top-k customer states by mean payment over orders with the exact status.

    The mean is over payment rows, not orders: an order paid 80 + 20 contributes 80 and 20.
    Status matches exactly ('Delivered' and 'delivered ' do not). NULL state is a group.
    """
    return ticket_ranking(ticket_sums(t, status), k)


def negative_review_rate_by_category(
    t: TrustedTables, max_score: int = 2, min_reviews: int = 30, k: int = 15
) -> DataFrame:
    """Share of review x item rows scoring ``<= max_score`` per English category.

    Every review meets every item of its order (order status and existence do not matter).
    A NULL score counts in the total only. Categories with fewer than ``min_reviews`` rows are
    dropped; the top k rates are kept.

    """
    return negative_review_ranking(negative_review_sums(t, max_score), min_reviews, k)


def negative_review_sums(t: TrustedTables, max_score: int = 2) -> DataFrame:
    """Review x item rows per category, and those scoring ``<= max_score``.

    Reviews are reduced to counts per order, items pick those counts up in the order join,
    and the counts are summed per product before the product catalog is joined, so the
    catalog join sees one row per product and a hot product is combined map-side.
    """
    reviews = t.order_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("review_score") <= max_score).alias("n_negative"),
    )
    per_product = (
        t.order_items.select("order_id", "product_id")
        .join(reviews, "order_id")
        .groupBy("product_id")
        .agg(F.sum("n_reviews").alias("_t"), F.sum("n_negative").alias("_neg"))
    )
    return (
        per_product.join(product_categories(t), "product_id")
        .groupBy("category")
        .agg(F.sum("_t").alias("total_reviews"), F.sum("_neg").alias("negative_reviews"))
    )


def negative_review_ranking(sums: DataFrame, min_reviews: int = 30, k: int = 15) -> DataFrame:
    """The top categories by negative share, from :func:`negative_review_sums`."""
    ranked = sums.filter(F.col("total_reviews") >= min_reviews).select(
        "category",
        "total_reviews",
        "negative_reviews",
        percent("negative_reviews", "total_reviews").alias("negative_rate_pct"),
    )
    return top_k(ranked, "negative_rate_pct", ["category"], k)


def orders_with_delivery_days(t: TrustedTables) -> DataFrame:
    """Order rows (any status) with purchase and delivery times and the calendar days between.

    Negative spans are removed; 0 is kept. Repeated order rows stay repeated.
    """
    o = t.shop_orders
    return (
        o.filter(
            F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
        )
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias(
                "delivery_days"
            ),
        )
        .filter(F.col("delivery_days") >= 0)
    )


def delivery_bucket(days: Column, buckets=DELIVERY_BUCKETS) -> Column:
    """Label of the inclusive day range holding ``days``."""
    expr = None
    for label, lo, hi in buckets:
        cond = days >= lo if hi is None else days.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def review_score_by_delivery_bucket(t: TrustedTables, buckets=DELIVERY_BUCKETS) -> DataFrame:
    """Review rows and mean score per delivery-time bucket, ordered by the fastest bucket.

    ``total_orders`` counts joined review rows (not distinct orders); orders without reviews
    drop out.
    """
    return bucket_scores(bucket_sums(t, buckets))


def bucket_sums(t: TrustedTables, buckets=DELIVERY_BUCKETS) -> DataFrame:
    """Review rows, scores and the range of days per delivery-time bucket."""
    joined = orders_with_delivery_days(t).select("order_id", "delivery_days").join(
        _reviews_per_order(t), "order_id"
    )
    return (
        joined.withColumn("delivery_bucket", delivery_bucket(F.col("delivery_days"), buckets))
        .groupBy("delivery_bucket")
        .agg(
            F.sum("n_reviews").alias("total_orders"),
            F.sum("score_sum").alias("_s"),
            F.sum("score_n").alias("_n"),
            F.min("delivery_days").alias("min_days"),
            F.max("delivery_days").alias("max_days"),
        )
    )


def bucket_scores(sums: DataFrame) -> DataFrame:
    """Mean scores in order of the buckets, from :func:`bucket_sums`."""
    return sums.select(
        "delivery_bucket",
        "total_orders",
        round_ratio("_s", "_n", 3).alias("avg_review_score"),
        "min_days",
        "max_days",
    ).orderBy("min_days")


def seller_scores(t: TrustedTables, status: str = "delivered", min_orders: int = 50) -> DataFrame:
    """Per seller with at least ``min_orders`` orders of the exact status: revenue, distinct
    orders and mean review score over item x review rows (unranked)."""
    return named_sellers(seller_sums(t, status), t, min_orders)


def seller_sums(t: TrustedTables, status: str = "delivered") -> DataFrame:
    """Revenue, distinct orders and review scores per seller over orders of the exact status.

    Rows are order row x item x review x seller (all inner): an order without a review adds
    nothing, one with two reviews counts each item twice, a repeated order row counts again.
    """
    orders = (
        t.shop_orders.filter(F.col("order_status") == F.lit(status))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_order_rows"))
    )
    per_order = orders.join(_reviews_per_order(t), "order_id").select(
        "order_id",
        (F.col("n_order_rows") * F.col("n_reviews")).alias("w"),
        (F.col("n_order_rows") * F.col("score_sum")).alias("w_score_sum"),
        (F.col("n_order_rows") * F.col("score_n")).alias("w_score_n"),
    )
    items = t.order_items.select("order_id", "seller_id", cents("price").alias("price_cents"))
    return (
        items.join(per_order, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("price_cents") * F.col("w")).alias("_rev"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("w_score_sum").alias("_s"),
            F.sum("w_score_n").alias("_n"),
        )
    )


def named_sellers(sums: DataFrame, t: TrustedTables, min_orders: int = 50) -> DataFrame:
    """Sellers with enough orders and their places, from :func:`seller_sums`."""
    agg = sums.filter(F.col("total_orders") >= min_orders)
    sellers = t.sellers.select("seller_id", "seller_city", "seller_state")
    return agg.join(sellers, "seller_id").select(
        "seller_id",
        "seller_city",
        "seller_state",
        round_cents("_rev").alias("total_revenue"),
        "total_orders",
        round_ratio("_s", "_n", 3).alias("avg_review_score"),
    )


def top_sellers_by_revenue(
    t: TrustedTables, status: str = "delivered", min_orders: int = 50, k: int = 20
) -> DataFrame:
    """Top-k sellers by summed item price on orders with the exact status.

    Rows are order row x item x review x seller (all inner): an order without a review adds
    nothing, one with two reviews counts each item twice, a repeated order row counts again.
    """
    return top_k(seller_scores(t, status, min_orders), "total_revenue", ["seller_id"], k)


def top_rated_sellers(
    t: TrustedTables, status: str = "delivered", min_orders: int = 50, k: int = 20
) -> DataFrame:
    """Top-k sellers by mean review score among sellers with at least ``min_orders`` orders
    of the exact status; equal scores go to the higher revenue, then the smaller seller id.
    The same rows as the revenue ranking, ranked by rating instead of volume."""
    scores = seller_scores(t, status, min_orders)
    order = [
        F.col("avg_review_score").desc_nulls_last(),
        F.col("total_revenue").desc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
    ]
    return scores.orderBy(*order).limit(k)


def monthly_category_counts(t: TrustedTables) -> DataFrame:
    """Unordered (year_month, category, total_orders): distinct orders per month and category."""
    orders = t.shop_orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", year_month("order_purchase_timestamp").alias("year_month")
    )
    return (
        t.order_items.select("order_id", "product_id")
        .join(orders, "order_id")
        .join(product_categories(t), "product_id")
        .groupBy("year_month", "category")
        .agg(F.count_distinct("order_id").alias("total_orders"))
    )


def monthly_order() -> list[Column]:
    """Series order: month ascending, orders descending, category ascending."""
    return [F.col("year_month").asc(), F.col("total_orders").desc(), F.col("category").asc()]


def monthly_category_orders(t: TrustedTables) -> DataFrame:
    """Distinct orders per purchase month and English category, over all statuses.

    An order with items in two categories counts once in each. Ordered by month, then
    orders (descending), then category. No limit.
    """
    return monthly_category_counts(t).orderBy(*monthly_order())


def calendar_month_category_orders(t: TrustedTables) -> DataFrame:
    """Seasonality: distinct orders per calendar month (1-12, all years together) and
    category, with that month's share of the category's distinct orders.

    An order counts once per month and category it has items in (all statuses, purchase time
    not NULL). The share is over the category's distinct orders in all months, so an order
    whose rows fall in two months counts in each month but once in the total.
    """
    orders = t.shop_orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.month("order_purchase_timestamp").alias("month")
    )
    items = t.order_items.select("order_id", "product_id").join(product_categories(t), "product_id")
    keyed = orders.join(items.select("order_id", "category"), "order_id")
    per_month = keyed.groupBy("month", "category").agg(F.count_distinct("order_id").alias("orders"))
    per_category = keyed.groupBy("category").agg(F.count_distinct("order_id").alias("_all"))
    return (
        per_month.join(per_category, "category")
        .select(
            F.col("month").cast("int").alias("month"),
            "category",
            "orders",
            percent("orders", "_all").alias("share_of_category_pct"),
        )
        .orderBy("month", F.col("orders").desc(), "category")
    )


# ---------------------------------------------------------------------------------------
# SQL reports (column names as the SQL reports publish them)
# ---------------------------------------------------------------------------------------


def best_selling_categories(t: TrustedTables, k: int = 10) -> DataFrame:
    """Top-k English categories by item rows (orders and status do not matter).

    Items are counted per product first, so the join to the product catalog sees one row per
    product instead of one per item, and a hot product is combined map-side.
    """
    per_product = t.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    agg = (
        per_product.join(product_categories(t), "product_id")
        .groupBy(F.col("category").alias("categoria"))
        .agg(F.sum("n").alias("total_ventas"))
    )
    return top_k(agg, "total_ventas", ["categoria"], k)


def ticket_by_state(t: TrustedTables, k: int = 10) -> DataFrame:
    """Top-k customer states by mean payment row over orders of any status."""
    return ticket_ranking(ticket_sums(t, None), k).select(
        F.col("customer_state").alias("estado"),
        F.col("avg_ticket").alias("ticket_promedio"),
        F.col("total_orders").alias("total_ordenes"),
    )


def rating_by_category(t: TrustedTables, k: int = 10) -> DataFrame:
    """Top-k English categories by mean review score over review x order row x item rows.

    Reviews of orders missing from the orders table drop out; an order with two order rows
    counts twice. No minimum count. Weights are summed per product before the product
    catalog is joined, so that join sees one row per product.
    """
    order_rows = t.shop_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_order_rows"))
    per_order = _reviews_per_order(t).join(order_rows, "order_id").select(
        "order_id",
        (F.col("n_reviews") * F.col("n_order_rows")).alias("w"),
        (F.col("score_sum") * F.col("n_order_rows")).alias("w_s"),
        (F.col("score_n") * F.col("n_order_rows")).alias("w_n"),
    )
    per_product = (
        t.order_items.select("order_id", "product_id")
        .join(per_order, "order_id")
        .groupBy("product_id")
        .agg(F.sum("w_s").alias("_s"), F.sum("w_n").alias("_n"), F.sum("w").alias("_w"))
    )
    agg = (
        per_product.join(product_categories(t), "product_id")
        .groupBy(F.col("category").alias("categoria"))
        .agg(
            F.sum("_s").alias("_s"),
            F.sum("_n").alias("_n"),
            F.sum("_w").alias("total_reviews"),
        )
    )
    ranked = agg.select(
        "categoria", round_ratio("_s", "_n", 2).alias("calificacion_promedio"), "total_reviews"
    )
    return top_k(ranked, "calificacion_promedio", ["categoria"], k)


def delivery_time_by_state(t: TrustedTables, k: int = 10) -> DataFrame:
    """Top-k customer states by mean elapsed delivery days (whole 24-hour periods).

    Orders of any status with both times; negative values are kept.
    """
    o = t.shop_orders.filter(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "customer_id",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("d"),
    )
    agg = (
        o.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.sum("d").alias("_s"), F.count(F.lit(1)).alias("total_ordenes"))
    )
    ranked = agg.select(
        F.col("customer_state").alias("estado"),
        round_ratio("_s", "total_ordenes", 1).alias("dias_promedio_entrega"),
        "total_ordenes",
    )
    return top_k(ranked, "dias_promedio_entrega", ["estado"], k)


def payment_methods_unordered(t: TrustedTables) -> DataFrame:
    agg = t.order_payments.groupBy(F.col("payment_type").alias("metodo_pago")).agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum(cents("payment_value")).alias("_c"),
        F.count("payment_value").alias("_n"),
    )
    return agg.select(
        "metodo_pago",
        "total_transacciones",
        mean_cents("_c", "_n").alias("valor_promedio"),
        round_cents("_c").alias("valor_total"),
    )


def payment_methods(t: TrustedTables) -> DataFrame:
    """Rows, mean and total value per payment type, most used first."""
    return payment_methods_unordered(t).orderBy(
        F.col("total_transacciones").desc(), F.col("metodo_pago").asc()
    )


# ---------------------------------------------------------------------------------------
# Dashboard series
# ---------------------------------------------------------------------------------------


def top_categories(monthly: DataFrame, n: int = 5) -> list[str]:
    """The n categories with the most monthly orders overall; ties to the smaller name.

    Only n names reach the driver; they become the pivot's column list.
    """
    totals = monthly.groupBy("category").agg(F.sum("total_orders").alias("_t"))
    rows = top_k(totals, "_t", ["category"], n).select("category").collect()
    return [r["category"] for r in rows]


def _monthly_once(t: TrustedTables) -> DataFrame:
    """The monthly category series, computed once and checkpointed to the shared checkpoint
    folder: it is small (months x categories) and both the top-N choice and the pivot read it,
    so the joins and distinct counts behind it run once and lineage stops here."""
    ensure_checkpoint_dir(t.spark)
    return monthly_category_counts(t).checkpoint(eager=True)


def trend_wide(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` top categories of the monthly series, one zero-filled column each."""
    names = sorted(top_categories(monthly, n))
    return (
        monthly.filter(F.col("category").isin(names))
        .groupBy("year_month")
        .pivot("category", names)
        .agg(F.sum("total_orders"))
        .na.fill(0, subset=names)
        .orderBy("year_month")
    )


def top_category_trend_wide(t: TrustedTables, n: int = 5) -> DataFrame:
    """One row per month where a top category has orders, one zero-filled column per category."""
    return trend_wide(_monthly_once(t), n)


def trend_long(monthly: DataFrame, n: int = 5) -> DataFrame:
    """Long form of the trend chart: (year_month, category, total_orders), zero-filled.

    Months where none of the top categories has orders are absent. Built by pivoting on the
    n chosen names and unpivoting again, so no month x category grid is ever cross-joined.
    """
    wide = trend_wide(monthly, n)
    names = [c for c in wide.columns if c != "year_month"]
    if not names:
        return monthly.limit(0)
    long = wide.unpivot(
        ["year_month"], [F.col(f"`{c}`") for c in names], "category", "total_orders"
    )
    return long.select(
        "year_month", "category", F.col("total_orders").cast("long").alias("total_orders")
    ).orderBy("year_month", "category")


def top_category_trend(t: TrustedTables, n: int = 5) -> DataFrame:
    """The trend chart's series computed from the tables; see :func:`trend_long`."""
    return trend_long(_monthly_once(t), n)


def seller_revenue_series(t: TrustedTables, width: int = 12) -> DataFrame:
    """Top sellers' revenue with seller ids shortened to ``width`` characters, in rank order."""
    return top_sellers_by_revenue(t).select(
        F.substring("seller_id", 1, width).alias("seller_label"), "total_revenue"
    )


def monthly_category_preview(t: TrustedTables, n: int = 50) -> DataFrame:
    """The first n rows of the monthly category series, in its order."""
    return monthly_category_counts(t).orderBy(*monthly_order()).limit(n)


# ---------------------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------------------


def run_delivered_ticket_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivered_ticket_by_state(_trusted(spark, source_dir))


def run_negative_review_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_review_rate_by_category(_trusted(spark, source_dir))


def run_orders_with_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_with_delivery_days(_trusted(spark, source_dir))


def run_review_score_by_delivery_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_score_by_delivery_bucket(_trusted(spark, source_dir))


def run_top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_sellers_by_revenue(_trusted(spark, source_dir))


def run_top_rated_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_rated_sellers(_trusted(spark, source_dir))


def run_monthly_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_category_orders(_trusted(spark, source_dir))


def run_calendar_month_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar_month_category_orders(_trusted(spark, source_dir))


def run_best_selling_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return best_selling_categories(_trusted(spark, source_dir))


def run_ticket_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_by_state(_trusted(spark, source_dir))


def run_rating_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_by_category(_trusted(spark, source_dir))


def run_delivery_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_time_by_state(_trusted(spark, source_dir))


def run_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_methods(_trusted(spark, source_dir))


def run_top_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_category_trend(_trusted(spark, source_dir))


def run_seller_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_revenue_series(_trusted(spark, source_dir))


def run_monthly_category_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_category_preview(_trusted(spark, source_dir))
