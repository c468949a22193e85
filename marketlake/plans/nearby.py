"""Which sellers are close to each buyer location, by a join on grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import EARTH_RADIUS_KM, LAT_RANGE, great_circle_km
from marketlake.plans.analytics import geolocation_zip_centroids
from marketlake.session import new_run_root
from marketlake.sources.tables import TrustedTables

#: Search radii in km after the first; the last reaches any two points of the country.
WIDER_KM = (500.0, 2500.0, 10000.0)


def cell_size(km: float) -> tuple[float, float]:
    """Degrees of latitude and longitude that two points within ``km`` differ by at most."""
    angle = km / EARTH_RADIUS_KM
    shrink = math.cos(math.radians(max(abs(x) for x in LAT_RANGE)))
    across = math.sin(min(angle, math.pi) / 2) / shrink
    lng = 360.0 if across >= 1 or angle >= math.pi else math.degrees(2 * math.asin(across))
    return math.degrees(angle) * 1.001, lng * 1.001


def _cell(lat: Column, lng: Column, size: tuple[float, float]) -> tuple[Column, Column]:
    return F.floor(lat / size[0]), F.floor(lng / size[1])


def within_km(places: DataFrame, sites: DataFrame, km: float) -> DataFrame:
    """Pairs of ``places(place, lat, lng)`` and ``sites(site, site_lat, site_lng, ...)`` at most ``km`` apart.

    Each place looks into its own grid cell and the eight around it, so only close pairs meet.
    """
    size = cell_size(km)
    i, j = _cell(F.col("lat"), F.col("lng"), size)
    around = F.sequence(F.lit(-1), F.lit(1))
    looking = (
        places.withColumn("di", F.explode(around))
        .withColumn("dj", F.explode(around))
        .select("*", (i + F.col("di")).alias("i"), (j + F.col("dj")).alias("j"))
        .drop("di", "dj")
    )
    i, j = _cell(F.col("site_lat"), F.col("site_lng"), size)
    distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("site_lat"), F.col("site_lng"))
    standing = sites.withColumns({"i": i, "j": j})
    return looking.join(standing, ["i", "j"]).withColumn("km", distance).filter(F.col("km") <= km).drop("i", "j")


def sellers_near_buyers(t: TrustedTables, km: float = 100.0) -> DataFrame:
    """Per buyer zip prefix: its buyers, sellers at most ``km`` away, and the nearest seller.

    Sellers and buyers are first reduced to zip prefixes. Places with no seller in reach search
    again in wider circles, so the nearest seller is found however far it is.
    """
    spark = t.customers.sparkSession
    folder = new_run_root(spark, "sellers-near-buyers")
    centroids = geolocation_zip_centroids(t).select("zip_prefix", "lat", "lng").filter("lat IS NOT NULL AND lng IS NOT NULL")
    centroids.write.parquet(f"{folder}/locations")
    located = spark.read.schema(centroids.schema).parquet(f"{folder}/locations")

    buyers = (
        t.customers.groupBy(F.col("customer_zip_code_prefix").alias("zip_prefix"))
        .agg(F.count_distinct("customer_unique_id").alias("buyers"))
        .join(located, "zip_prefix")
    )
    sites = (
        t.sellers.groupBy(F.col("seller_zip_code_prefix").alias("zip_prefix"))
        .agg(F.count_distinct("seller_id").alias("sellers"), F.min("seller_id").alias("seller_id"))
        .join(located, "zip_prefix")
        .select(F.col("lat").alias("site_lat"), F.col("lng").alias("site_lng"), "sellers", "seller_id")
    )
    nearest = F.min(F.struct("km", "seller_id")).alias("nearest")
    found = None
    left = places = buyers.select("zip_prefix", "lat", "lng")
    for step, radius in enumerate((km, *(r for r in WIDER_KM if r > km))):
        counted = F.sum("sellers") if step == 0 else F.lit(0).cast("long")
        reached = within_km(left, sites, radius).groupBy("zip_prefix").agg(counted.alias("near"), nearest)
        reached.write.parquet(f"{folder}/reached_{step}")
        reached = spark.read.schema(reached.schema).parquet(f"{folder}/reached_{step}")
        found = reached if found is None else found.unionByName(reached)
        left = places.join(found, "zip_prefix", "left_anti")
        if left.isEmpty():
            break
    return buyers.join(found, "zip_prefix", "left").select(
        "zip_prefix",
        "buyers",
        F.coalesce("near", F.lit(0)).alias("sellers_100km" if km == 100 else "sellers_near"),
        F.col("nearest.seller_id").alias("nearest_seller_id"),
        F.col("nearest.km").alias("nearest_km"),
    )


def run_sellers_near_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers_near_buyers(TrustedTables.from_raw(spark, source_dir))
