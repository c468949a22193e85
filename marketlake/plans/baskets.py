"""Products that recur together in orders, as sets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_root
from marketlake.sources.tables import TrustedTables


def products_bought_together(t: TrustedTables, min_orders: int = 3) -> DataFrame:
    """Every set of two or more products that at least ``min_orders`` baskets hold, with its lift.

    Sets grow by one product at a time, always by a greater id, and only inside baskets that
    hold the set; a set too rare is dropped with all that would grow from it. Equal baskets
    are one row with a weight. Each size is stored before the next, so work follows the sets
    that are found, not all combinations.

    Lift above 1: together more often than chance. NULL products don't occur in trusted rows.
    """
    spark = t.order_items.sparkSession
    folder = new_run_root(spark, "products-bought-together")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    lines = stored(t.order_items.select("order_id", "product_id").distinct(), "lines")
    total = lines.agg(F.count_distinct("order_id")).first()[0]
    common = lines.groupBy("product_id").agg(F.count("*").alias("n")).filter(F.col("n") >= min_orders)
    baskets = stored(
        lines.join(common, "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct("product_id", (F.col("n") / max(total, 1)).alias("share")))).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .agg(F.count("*").alias("weight")),
        "baskets",
    )
    # A row per basket and set: the set, its chance, and the basket's products after the set's last.
    grown = baskets.select(
        F.array().cast("array<string>").alias("products"), F.lit(1.0).alias("chance"), F.col("basket").alias("rest"), "weight"
    )
    found, size = None, 0
    while True:
        size += 1
        longer = grown.select(F.posexplode("rest").alias("at", "next"), "*").select(
            F.concat("products", F.array("next.product_id")).alias("products"),
            (F.col("chance") * F.col("next.share")).alias("chance"),
            F.expr("slice(rest, at + 2, size(rest))").alias("rest"),
            "weight",
        )
        if size == 1:
            grown = longer.filter(F.size("rest") > 0)
            continue
        longer = stored(longer, f"occurrences_{size}")
        sets = stored(
            longer.groupBy("products")
            .agg(F.sum("weight").alias("orders"), F.first("chance").alias("chance"))
            .filter(F.col("orders") >= min_orders),
            f"sets_{size}",
        )
        found = sets if found is None else found.unionByName(sets)
        if sets.isEmpty():
            break
        grown = longer.filter(F.size("rest") > 0).join(sets.select("products"), "products", "left_semi")
    return found.select("products", "orders", (F.col("orders") / max(total, 1) / F.col("chance")).alias("lift"))


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(TrustedTables.from_raw(spark, source_dir))
