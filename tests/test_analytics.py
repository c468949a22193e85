"""Analytics queries against independent DuckDB statements on the sample and odd tables."""

import pytest

ORDERED = {
    "basket_size_distribution",
    "top_products_by_revenue",
    "late_delivery_rate_by_state",
    "installment_profile_by_payment_type",
    "order_status_counts",
    "review_answer_backlog",
}

QUERIES = [
    "repeat_buyer_rate_by_state",
    "buyer_purchase_summary",
    "buyer_cohort_retention",
    "basket_size_distribution",
    "category_pair_cooccurrence",
    "freight_ratio_by_category",
    "top_products_by_revenue",
    "monthly_revenue_and_orders",
    "review_response_time_by_score",
    "review_comment_share_by_score",
    "weekday_hour_order_counts",
    "geolocation_zip_centroids",
    "late_delivery_rate_by_state",
    "seller_handoff_compliance",
    "state_shipping_flows",
    "installment_profile_by_payment_type",
    "order_status_counts",
    "buyer_seller_distance_by_state",
    "seller_monthly_revenue",
    "review_answer_backlog",
    "review_words_by_sentiment",
]


def test_comment_trimming_counts_code_points(spark):
    from marketlake.functions.text import code_points, strip_unicode_space
    from pyspark.sql import functions as F

    # Made-up review comments for the test: padding of several kinds, an emoji, accents.
    texts = ["  ok\r\n", "\t ", "", None, "　café \U0001F600\n", "   x  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [
        tuple(r)
        for r in df.select(strip_unicode_space("t").alias("s"))
        .select("s", code_points(F.col("s")))
        .collect()
    ]
    expected = [(t.strip(), len(t.strip())) if t is not None else (None, None) for t in texts]
    assert got == expected
