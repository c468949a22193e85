"""The dashboard's chart series, read from the published reports.

A refresh reads a few small folders of the refined zone; no join or distinct count runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.lake import publish_reports
from marketlake.plans.reports import trend_long, trend_wide
from marketlake.session import new_run_root
from marketlake.sources.tables import TrustedTables

#: Bar charts: refined folder, plotted column, label column, and the column that sorts the bars
#: if it isn't the plotted one.
BAR_CHARTS = (
    ("q1_ticket_por_estado", "avg_ticket", "customer_state", None),
    ("q2_reviews_negativas", "negative_rate_pct", "category", None),
    ("q3_entrega_vs_score", "avg_review_score", "delivery_bucket", "min_days"),
    ("q4_top_vendedores", "total_revenue", "seller_id", None),
)
TREND_CHART = "q5_ordenes_mes_categoria"
LABEL_WIDTH = {"seller_id": 12}


def refined_dashboard_feed(spark: SparkSession, refined: str) -> DataFrame:
    """``chart, series, position, label, value``: one row per plotted point.

    Bars stand in the order of their report, points of the monthly trend by month within each
    of the five top categories. An empty report gives no points.
    """
    parts = []
    for folder, value, label, sorted_by in BAR_CHARTS:
        order = [F.col(sorted_by)] if sorted_by else [F.col(value).desc_nulls_last(), F.col(label).asc_nulls_last()]
        # A published bar report has at most twenty rows.
        parts.append(
            spark.read.parquet(f"{refined}/{folder}").select(
                F.lit(folder).alias("chart"),
                F.lit(value).alias("series"),
                F.row_number().over(Window.orderBy(*order)).alias("position"),
                (F.substring(label, 1, LABEL_WIDTH[label]) if label in LABEL_WIDTH else F.col(label)).alias("label"),
                F.col(value).cast("double").alias("value"),
            )
        )
    trend = trend_long(spark.read.parquet(f"{refined}/{TREND_CHART}"))
    parts.append(
        trend.select(
            F.lit(TREND_CHART).alias("chart"),
            F.col("category").alias("series"),
            F.row_number().over(Window.partitionBy("category").orderBy("year_month")).alias("position"),
            F.col("year_month").alias("label"),
            F.col("total_orders").cast("double").alias("value"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def refined_trend_wide(spark: SparkSession, refined: str) -> DataFrame:
    """The monthly trend as a table: one row per month, one zero-filled column per top category."""
    return trend_wide(spark.read.parquet(f"{refined}/{TREND_CHART}"))


def _published(spark: SparkSession, source_dir: str) -> str:
    refined = f"{new_run_root(spark, 'dashboard')}/refined"
    publish_reports(spark, TrustedTables.from_raw(spark, source_dir), refined)
    return refined


def run_refined_dashboard_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return refined_dashboard_feed(spark, _published(spark, source_dir))


def run_top_category_trend_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return refined_trend_wide(spark, _published(spark, source_dir))
