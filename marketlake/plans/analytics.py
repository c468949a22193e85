"""Marketplace analytics beyond the published reports: buyers and cohorts, baskets and
category pairs, review behaviour, time-of-day patterns, revenue, freight and distances.

Each function takes ``TrustedTables`` and returns a lazy DataFrame; ``run_<name>`` wrappers
take ``(spark, source_dir)``. Aggregations are staged so hot keys (a seller with a tenth of
all items, a buyer with many orders) are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.geo import great_circle_km, is_plausible
from marketlake.functions.numeric import cents, mean_cents, percent, round_cents, round_ratio
from marketlake.functions.text import city_fold_simple, code_points, strip_accents, strip_unicode_space
from marketlake.functions.timeutil import elapsed_seconds, year_month
from marketlake.operators.topk import top_k
from marketlake.plans.reports import product_categories
from marketlake.sources.tables import TrustedTables


def _trusted(spark: SparkSession, source_dir: str) -> TrustedTables:
    return TrustedTables.from_raw(spark, source_dir)


def distinct_by_order(df: DataFrame) -> DataFrame:
    """Distinct whole rows, hash-partitioned by ``order_id``.

    Partitioning by order first satisfies both the de-duplication (order_id is one of the
    row's columns) and any later grouping or join on ``order_id``, so one shuffle serves all.
    """
    return df.repartition("order_id").distinct()


def buyer_orders(t: TrustedTables) -> DataFrame:
    """(customer_unique_id, customer_state, order_id, order_purchase_timestamp) per joined row."""
    return t.shop_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )


# ---------------------------------------------------------------------------------------
# Buyers
# ---------------------------------------------------------------------------------------


def repeat_buyer_rate_by_state(t: TrustedTables) -> DataFrame:
    """Per customer state: distinct buyers, buyers with two or more orders there, and the rate."""
    per_buyer = (
        buyer_orders(t)
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n"))
    )
    agg = per_buyer.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    )
    return agg.select(
        "customer_state",
        "buyers",
        "repeat_buyers",
        percent("repeat_buyers", "buyers").alias("repeat_rate_pct"),
    )


def buyer_purchase_summary(t: TrustedTables) -> DataFrame:
    """One row per buyer: distinct orders, first and last purchase, total paid.

    Total paid sums each distinct order's distinct payment rows (an exact repeated payment row
    counts once), 0 when no payment exists.
    """
    per_order = (
        buyer_orders(t)
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("_first"),
            F.max("order_purchase_timestamp").alias("_last"),
        )
    )
    paid = (
        distinct_by_order(t.order_payments)
        .groupBy("order_id")
        .agg(F.sum(cents("payment_value")).alias("_paid"))
    )
    agg = (
        per_order.join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("_first").alias("first_purchase"),
            F.max("_last").alias("last_purchase"),
            F.sum(F.coalesce("_paid", F.lit(0))).alias("_paid"),
        )
    )
    return agg.select(
        "customer_unique_id",
        "orders",
        "first_purchase",
        "last_purchase",
        round_cents("_paid").alias("total_paid"),
    )


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_label(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def buyer_cohort_retention(t: TrustedTables) -> DataFrame:
    """Buyers by month of first purchase, and how many buy in each later month.

    Purchases are first reduced to distinct (buyer, month) pairs, so a buyer with thousands
    of orders weighs at most one row per month before the first-month join.
    """
    bo = buyer_orders(t).filter(F.col("order_purchase_timestamp").isNotNull())
    months = bo.select(
        "customer_unique_id", _month_index(F.col("order_purchase_timestamp")).alias("_m")
    ).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("_m").alias("_first"))
    since = months.join(first, "customer_unique_id").select(
        _month_label(F.col("_first")).alias("cohort_month"),
        (F.col("_m") - F.col("_first")).cast("int").alias("months_since"),
    )
    agg = since.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    cohort = Window.partitionBy("cohort_month")
    return agg.withColumn(
        "cohort_size",
        F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(cohort),
    )


# ---------------------------------------------------------------------------------------
# Baskets and categories
# ---------------------------------------------------------------------------------------


def basket_size_distribution(t: TrustedTables) -> DataFrame:
    """How many orders have 1, 2, ... distinct items, with their share of all orders."""
    per_order = t.order_items.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("items_per_order")
    )
    agg = per_order.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("orders"))
    everything = Window.partitionBy()
    return (
        agg.withColumn("_all", F.sum("orders").over(everything))
        .select(
            F.col("items_per_order").cast("long").alias("items_per_order"),
            "orders",
            percent("orders", "_all").alias("share_pct"),
        )
        .orderBy("items_per_order")
    )


def category_pair_cooccurrence(t: TrustedTables) -> DataFrame:
    """Unordered pairs of categories bought in one order, with the number of such orders.

    Orders are first reduced to their sorted set of categories and counted per distinct set;
    pairs are expanded once per distinct set (weighted by its order count), never per order,
    so a popular combination costs one row however many orders share it.
    """
    sets = (
        t.order_items.select("order_id", "product_id")
        .join(product_categories(t), "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
        .filter(F.size("cats") >= 2)
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = F.size("cats")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.struct(
                    F.element_at("cats", i).alias("category_a"),
                    F.element_at("cats", j).alias("category_b"),
                ),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
        .agg(F.sum("n").alias("orders"))
    )


def freight_ratio_by_category(t: TrustedTables) -> DataFrame:
    """Items, price, freight and freight as a share of price per English category."""
    per_product = (
        t.order_items.filter(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(cents("price")).alias("p"),
            F.sum(cents("freight_value")).alias("f"),
        )
    )
    agg = (
        per_product.join(product_categories(t), "product_id")
        .groupBy("category")
        .agg(F.sum("n").alias("items"), F.sum("p").alias("_p"), F.sum("f").alias("_f"))
    )
    return agg.select(
        "category",
        "items",
        round_cents("_p").alias("total_price"),
        round_cents("_f").alias("total_freight"),
        percent("_f", "_p").alias("freight_pct"),
    )


def top_products_by_revenue(t: TrustedTables, k: int = 20) -> DataFrame:
    """The k products with the most item revenue, with item count and English category."""
    per_product = t.order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(cents("price")).alias("_rev")
    )
    ranked = per_product.join(product_categories(t), "product_id", "left").select(
        "product_id", "category", "items", round_cents("_rev").alias("revenue")
    )
    return top_k(ranked, "revenue", ["product_id"], k)


def monthly_revenue_and_orders(t: TrustedTables) -> DataFrame:
    """Orders, item rows, revenue and freight per month of each order's first purchase time."""
    months = (
        t.shop_orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("_ts"))
        .select("order_id", year_month("_ts").alias("year_month"))
    )
    items = t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents("price")).alias("_p"),
        F.sum(cents("freight_value")).alias("_f"),
    )
    agg = (
        months.join(items, "order_id", "left")
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("_n", F.lit(0))).alias("items"),
            F.sum("_p").alias("_p"),
            F.sum("_f").alias("_f"),
        )
    )
    return agg.select(
        "year_month",
        "orders",
        F.col("items").cast("long").alias("items"),
        round_cents("_p").alias("revenue"),
        round_cents("_f").alias("freight"),
    )


def seller_monthly_revenue(t: TrustedTables) -> DataFrame:
    """Per seller and month of each order's first purchase time: item rows, distinct orders,
    item revenue and freight (the seller-side view of the monthly revenue report).

    Months come from one row per order, so repeated order rows do not multiply items; a hot
    seller's rows are combined map-side before the shuffle on (seller, month).
    """
    months = (
        t.shop_orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("_ts"))
        .select("order_id", year_month("_ts").alias("year_month"))
    )
    agg = (
        t.order_items.select("order_id", "seller_id", "price", "freight_value")
        .join(months, "order_id")
        .groupBy("seller_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(cents("price")).alias("_p"),
            F.sum(cents("freight_value")).alias("_f"),
        )
    )
    return agg.select(
        "seller_id",
        "year_month",
        "items",
        "orders",
        round_cents("_p").alias("revenue"),
        round_cents("_f").alias("freight"),
    )


# ---------------------------------------------------------------------------------------
# Reviews and time patterns
# ---------------------------------------------------------------------------------------


def review_response_time_by_score(t: TrustedTables) -> DataFrame:
    """Hours from review creation to answer, per score: mean, max and share within 72 hours."""
    r = t.order_reviews.filter(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    ).select(
        "review_score",
        elapsed_seconds(
            F.col("review_creation_date").cast("timestamp_ntz"),
            F.col("review_answer_timestamp").cast("timestamp_ntz"),
        ).alias("s"),
    )
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("s").alias("_s"),
        F.max("s").alias("_max"),
        F.count_if(F.col("s") <= 72 * 3600).alias("_in72"),
    )
    return agg.select(
        "review_score",
        "reviews",
        round_ratio("_s", "reviews * 3600", 2).alias("avg_hours"),
        (F.col("_max") / F.lit(3600.0)).alias("max_hours"),
        percent("_in72", "reviews").alias("share_within_72h_pct"),
    )


def review_comment_share_by_score(t: TrustedTables) -> DataFrame:
    """Share of reviews with a written comment, and mean comment length, per score."""
    text = strip_unicode_space("review_comment_message")
    r = t.order_reviews.select(
        "review_score",
        F.when(F.length(text) > 0, code_points(text)).alias("chars"),
    )
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("chars").alias("with_comment"),
        F.sum("chars").alias("_c"),
    )
    return agg.select(
        "review_score",
        "reviews",
        "with_comment",
        percent("with_comment", "reviews").alias("comment_pct"),
        round_ratio("_c", "with_comment", 1).alias("avg_comment_chars"),
    )


def review_words_by_sentiment(t: TrustedTables, max_score: int = 2) -> DataFrame:
    """Per word of the review comments: negative and other reviews that hold it, and its lean.

    A word is a run of letters, without case and accents; a review counts once per word. Above 0,
    ``lean`` marks words of unhappy buyers: the log of how much larger a share of the negative
    reviews with words holds it than of the others, one review added to every count. Repeated
    rows count once, reviews without a score not at all.
    """
    text = strip_accents(F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message")))
    reviews = distinct_by_order(t.order_reviews.filter(F.col("review_score").isNotNull())).select(
        (F.col("review_score") <= max_score).alias("negative"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("words"),
    )
    counts = (F.count_if("negative").alias("negative_reviews"), F.count_if(~F.col("negative")).alias("other_reviews"))
    all_negative, all_other = reviews.filter(F.size("words") > 0).agg(*counts).first()
    share = lambda part, whole: (F.col(part) + 1) / F.lit(whole + 1)
    lean = F.log(share("negative_reviews", all_negative) / share("other_reviews", all_other))
    per_word = reviews.select("negative", F.explode("words").alias("word")).groupBy("word").agg(*counts)
    return per_word.withColumn("lean", F.round(lean, 6))


def review_answer_backlog(t: TrustedTables) -> DataFrame:
    """Per calendar day: reviews created, reviews answered, and reviews open at the end of the
    day (created on or before it, answered after it).

    Each review is two events, +1 on its creation date and -1 on its answer date. Events are
    summed per day, a running sum gives the open count, and each day is repeated up to the next
    one with events, so that reviews are read once. Reviews without both dates, or answered
    before they were created, are left out.
    """
    r = t.order_reviews.select(
        F.to_date("review_creation_date").alias("c"), F.to_date("review_answer_timestamp").alias("a")
    ).filter(F.col("c").isNotNull() & F.col("a").isNotNull() & (F.col("a") >= F.col("c")))
    both = F.array(
        F.struct(F.col("c").alias("event_day"), F.lit(1).alias("created"), F.lit(0).alias("answered")),
        F.struct(F.col("a").alias("event_day"), F.lit(0).alias("created"), F.lit(1).alias("answered")),
    )
    events = (
        r.select(F.inline(both))
        .groupBy("event_day")
        .agg(F.sum("created").alias("created"), F.sum("answered").alias("answered"))
    )
    by_day = Window.orderBy("event_day")
    until = F.coalesce(F.date_sub(F.lead("event_day").over(by_day), 1), "event_day")
    days = events.select(
        "*", F.sum(F.col("created") - F.col("answered")).over(by_day).alias("open_reviews"), until.alias("until")
    ).withColumn("day", F.explode(F.sequence("event_day", "until")))
    on_day = F.col("day") == F.col("event_day")
    return days.select(
        "day",
        F.when(on_day, F.col("created")).otherwise(0).alias("created"),
        F.when(on_day, F.col("answered")).otherwise(0).alias("answered"),
        "open_reviews",
    ).orderBy("day")


def weekday_hour_order_counts(t: TrustedTables) -> DataFrame:
    """Distinct orders per ISO weekday (1 Monday .. 7 Sunday) and hour of purchase."""
    o = t.shop_orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        (F.weekday("order_purchase_timestamp") + 1).cast("int").alias("weekday"),
        F.hour("order_purchase_timestamp").cast("int").alias("hour"),
    )
    return o.groupBy("weekday", "hour").agg(F.count_distinct("order_id").alias("orders"))


# ---------------------------------------------------------------------------------------
# Geography
# ---------------------------------------------------------------------------------------


def geolocation_zip_centroids(t: TrustedTables) -> DataFrame:
    """One location per zip prefix: mean plausible coordinates, main state, city count.

    Three aggregations keyed by zip (coordinates; states; folded city names) replace one
    aggregation with two distinct counts, which would copy every row once per distinct
    column; their outputs are all partitioned by zip, so joining them adds no shuffle. The
    result has at most one row per possible zip prefix.
    """
    g = t.geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_prefix")
    plausible = is_plausible(F.col("geolocation_lat"), F.col("geolocation_lng"))
    per_zip = g.groupBy("zip_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.when(plausible, F.col("geolocation_lat"))).alias("lat"),
        F.avg(F.when(plausible, F.col("geolocation_lng"))).alias("lng"),
    )
    states = (
        g.groupBy("zip_prefix", "geolocation_state")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("zip_prefix")
        .agg(
            F.min_by(
                "geolocation_state", F.struct((-F.col("n")).alias("a"), F.col("geolocation_state"))
            ).alias("main_state"),
            F.count("geolocation_state").alias("state_count"),
        )
    )
    cities = (
        g.select("zip_prefix", city_fold_simple("geolocation_city").alias("city"))
        .filter(F.col("city").isNotNull())
        .groupBy("zip_prefix", "city")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("zip_prefix")
        .agg(F.count(F.lit(1)).alias("city_count"))
    )
    return (
        per_zip.join(states, "zip_prefix", "left")
        .join(cities, "zip_prefix", "left")
        .select(
            "zip_prefix",
            "points",
            "lat",
            "lng",
            "main_state",
            F.coalesce("state_count", F.lit(0)).cast("long").alias("state_count"),
            F.coalesce("city_count", F.lit(0)).cast("long").alias("city_count"),
        )
    )


def buyer_seller_distance_by_state(t: TrustedTables) -> DataFrame:
    """Mean great-circle distance between buyer and seller zip centroids, per buyer state.

    Items are reduced to (order, seller) with a count within the shuffle by order that the
    join to orders needs anyway; the count weights the distance, so the mean is still over
    item rows.
    """
    loc = geolocation_zip_centroids(t).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    cust_loc = loc.select(
        F.col("zip_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("c_lat"),
        F.col("lng").alias("c_lng"),
    )
    sell_loc = loc.select(
        F.col("zip_prefix").alias("seller_zip_code_prefix"),
        F.col("lat").alias("s_lat"),
        F.col("lng").alias("s_lng"),
    )
    per_order_seller = (
        t.order_items.repartition("order_id")
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rows = (
        per_order_seller.join(t.shop_orders.select("order_id", "customer_id"), "order_id")
        .join(
            t.customers.select("customer_id", "customer_zip_code_prefix", "customer_state"),
            "customer_id",
        )
        .join(t.sellers.select("seller_id", "seller_zip_code_prefix", "seller_state"), "seller_id")
        .join(cust_loc, "customer_zip_code_prefix")
        .join(sell_loc, "seller_zip_code_prefix")
    )
    km = great_circle_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    agg = rows.groupBy("customer_state").agg(
        F.sum("_n").alias("items"),
        (F.sum(km * F.col("_n")) / F.sum("_n")).alias("_km"),
        F.sum(F.when(F.col("seller_state") == F.col("customer_state"), F.col("_n")).otherwise(0)).alias("_same"),
    )
    return agg.select(
        "customer_state",
        "items",
        F.round("_km", 1).alias("avg_km"),
        percent("_same", "items").alias("share_same_state_pct"),
    )


# ---------------------------------------------------------------------------------------
# Delivery and sellers
# ---------------------------------------------------------------------------------------


def late_delivery_rate_by_state(t: TrustedTables) -> DataFrame:
    """Share of delivered order rows whose delivery date is after the promised date."""
    o = t.shop_orders.filter(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "customer_id",
        (
            F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
        ).alias("late"),
    )
    agg = (
        o.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    )
    return agg.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        percent("late_orders", "delivered_orders").alias("late_rate_pct"),
    ).orderBy(F.col("late_rate_pct").desc_nulls_last(), F.col("customer_state").asc_nulls_last())


def seller_handoff_compliance(t: TrustedTables) -> DataFrame:
    """Per seller: shipped item rows and the share handed to the carrier after the limit."""
    rows = t.order_items.select("order_id", "seller_id", "shipping_limit_date").join(
        t.shop_orders.filter(F.col("order_delivered_carrier_date").isNotNull()).select(
            "order_id", "order_delivered_carrier_date"
        ),
        "order_id",
    )
    agg = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipped_items"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias(
            "late_items"
        ),
    )
    return agg.select(
        "seller_id",
        "shipped_items",
        "late_items",
        percent("late_items", "shipped_items").alias("late_rate_pct"),
    )


def state_shipping_flows(t: TrustedTables) -> DataFrame:
    """Items, distinct orders, mean freight and price from each seller state to each buyer state.

    Items are hash-partitioned by order once; that one shuffle serves both their reduction to
    one row per (order, seller), carrying counts and cent sums, and the join to orders, so
    the later joins move one row per order and seller instead of one per item. Sellers, a
    small dimension, join last. Each reduced row meets every matching order row, so repeated
    order rows still count again.
    """
    per_order_seller = (
        t.order_items.repartition("order_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(cents("freight_value")).alias("_f"),
            F.count("freight_value").alias("_fn"),
            F.sum(cents("price")).alias("_p"),
        )
    )
    rows = (
        per_order_seller.join(t.shop_orders.select("order_id", "customer_id"), "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    )
    agg = rows.groupBy("seller_state", "customer_state").agg(
        F.sum("_n").alias("total_items"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_f").alias("_f"),
        F.sum("_fn").alias("_fn"),
        F.sum("_p").alias("_p"),
    )
    return agg.select(
        "seller_state",
        "customer_state",
        "total_items",
        "total_orders",
        mean_cents("_f", "_fn").alias("avg_freight"),
        round_cents("_p").alias("total_price"),
    )


def installment_profile_by_payment_type(t: TrustedTables) -> DataFrame:
    """Payments per (type, installments), their value and share of the type's payments."""
    agg = t.order_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("total_payments"), F.sum(cents("payment_value")).alias("_v")
    )
    per_type = Window.partitionBy("payment_type")
    return agg.select(
        "payment_type",
        "payment_installments",
        "total_payments",
        round_cents("_v").alias("total_value"),
        percent("total_payments", F.sum("total_payments").over(per_type)).alias("share_of_type_pct"),
    ).orderBy(F.col("payment_type").asc_nulls_last(), F.col("payment_installments").asc_nulls_last())


def order_status_counts(t: TrustedTables) -> DataFrame:
    """Distinct orders and rows per exact status text, as a share of all distinct orders.

    One aggregation with a rollup computes the per-status counts and the grand total
    together; the total is attached to the few status rows by a window.
    """
    o = t.shop_orders
    agg = o.rollup("order_status").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_rows"),
        F.grouping("order_status").alias("_total_row"),
    )
    everything = Window.partitionBy()
    with_total = agg.withColumn(
        "_all", F.max(F.when(F.col("_total_row") == 1, F.col("total_orders"))).over(everything)
    )
    return (
        with_total.filter(F.col("_total_row") == 0)
        .select(
            "order_status",
            "total_orders",
            "total_rows",
            percent("total_orders", "_all").alias("share_pct"),
        )
        .orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_last())
    )


# ---------------------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------------------


def run_repeat_buyer_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_buyer_rate_by_state(_trusted(spark, source_dir))


def run_buyer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyer_purchase_summary(_trusted(spark, source_dir))


def run_buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyer_cohort_retention(_trusted(spark, source_dir))


def run_basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size_distribution(_trusted(spark, source_dir))


def run_category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_pair_cooccurrence(_trusted(spark, source_dir))


def run_freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return freight_ratio_by_category(_trusted(spark, source_dir))


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue(_trusted(spark, source_dir))


def run_monthly_revenue_and_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_and_orders(_trusted(spark, source_dir))


def run_seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_monthly_revenue(_trusted(spark, source_dir))


def run_review_response_time_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_response_time_by_score(_trusted(spark, source_dir))


def run_review_words_by_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_words_by_sentiment(_trusted(spark, source_dir))


def run_review_comment_share_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_comment_share_by_score(_trusted(spark, source_dir))


def run_review_answer_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_answer_backlog(_trusted(spark, source_dir))


def run_weekday_hour_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_hour_order_counts(_trusted(spark, source_dir))


def run_geolocation_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return geolocation_zip_centroids(_trusted(spark, source_dir))


def run_buyer_seller_distance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyer_seller_distance_by_state(_trusted(spark, source_dir))


def run_late_delivery_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_delivery_rate_by_state(_trusted(spark, source_dir))


def run_seller_handoff_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_handoff_compliance(_trusted(spark, source_dir))


def run_state_shipping_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_shipping_flows(_trusted(spark, source_dir))


def run_installment_profile_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return installment_profile_by_payment_type(_trusted(spark, source_dir))


def run_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_counts(_trusted(spark, source_dir))
