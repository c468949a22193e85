"""Learning tasks on the marketplace: the chance an order gets a low review score, expected
delivery days for a new order, and delivery zones from buyer locations.

Features are built with DataFrame joins and aggregations (one row per order); training and
scoring use Spark ML, so both run distributed over the whole tables. Train and held-out sets
are split by a hash of ``order_id`` (stable across runs and partitionings). Results keep the
held-out flag so quality can be measured on rows the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import great_circle_km
from marketlake.functions.numeric import cents
from marketlake.functions.timeutil import calendar_days
from marketlake.operators.current_state import current_rows
from marketlake.plans.analytics import geolocation_zip_centroids
from marketlake.plans.reports import product_categories
from marketlake.session import new_run_root
from marketlake.sources.tables import TrustedTables

HOLDOUT_SHARE = 0.2
SEED = 7


def fit_and_persist(pipeline: Pipeline, train: DataFrame, path: str | None, name: str) -> PipelineModel:
    """Fit ``pipeline``, save the fitted model under ``path`` (a fresh run folder of the lake
    when None) and return it as loaded back, so scoring uses the persisted model."""
    model = pipeline.fit(train)
    target = path or f"{new_run_root(train.sparkSession, 'models')}/{name}"
    model.write().overwrite().save(target)
    return PipelineModel.load(target)


def _stored(features: DataFrame) -> DataFrame:
    """``features`` written once to a run folder; every fitted stage and the scoring read that."""
    path = f"{new_run_root(features.sparkSession, 'features')}/features"
    features.write.parquet(path)
    return features.sparkSession.read.schema(features.schema).parquet(path)


def _holdout(order_id: str = "order_id", share: float = HOLDOUT_SHARE) -> F.Column:
    """Deterministic held-out flag from a hash of the order id."""
    return (F.pmod(F.xxhash64(order_id), F.lit(1000)) < int(share * 1000)).alias("in_holdout")


def _main_category(t: TrustedTables) -> DataFrame:
    """(order_id, category, n_items, price, freight, weight_g): per-order item features."""
    items = t.order_items.select(
        "order_id", "product_id", cents("price").alias("pc"), cents("freight_value").alias("fc")
    )
    products = t.products.select("product_id", "product_weight_g").join(product_categories(t), "product_id", "left")
    per_category = (
        items.join(products, "product_id", "left")
        .groupBy("order_id", "category")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("pc").alias("pc"), F.sum("fc").alias("fc"),
            F.sum("product_weight_g").alias("g"),
        )
    )
    return per_category.groupBy("order_id").agg(
        F.sum("n").alias("n_items"),
        (F.sum("pc") / 100.0).alias("price"),
        (F.sum("fc") / 100.0).alias("freight"),
        F.sum("g").cast("double").alias("weight_g"),
        F.min_by("category", F.struct((-F.col("n")).alias("a"), F.col("category").isNull(), "category")).alias("category"),
    )


def negative_review_features(t: TrustedTables) -> DataFrame:
    """One row per order: delivery, price, freight, items, category and (when reviewed) label.

    The label is 1 when any review of the order scores 2 or less, 0 when reviewed otherwise,
    NULL when the order has no scored review.
    """
    orders = current_rows(t.shop_orders).select(
        "order_id",
        F.when(
            calendar_days("order_purchase_timestamp", "order_delivered_customer_date") >= 0,
            calendar_days("order_purchase_timestamp", "order_delivered_customer_date"),
        )
        .cast("double")
        .alias("delivery_days"),
        F.when(
            F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"), 1.0
        )
        .otherwise(0.0)
        .alias("late"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
    )
    labels = (
        t.order_reviews.filter(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.max((F.col("review_score") <= 2).cast("double")).alias("label"))
    )
    return (
        orders.join(_main_category(t), "order_id", "left")
        .join(labels, "order_id", "left")
        .withColumn("category", F.coalesce("category", F.lit("unknown")))
        .na.fill(0.0, ["n_items", "price", "freight"])
        .withColumn("n_items", F.col("n_items").cast("double"))
        .withColumn("in_holdout", _holdout())
    )


def negative_review_classifier(t: TrustedTables, model_path: str | None = None) -> DataFrame:
    """Logistic regression of a low score on order features; scores every order.

    Returns order_id, negative_probability, predicted_negative, label (NULL when unreviewed)
    and in_holdout. Training uses reviewed orders outside the held-out share.
    """
    data = _stored(negative_review_features(t))
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["delivery_days"], outputCols=["delivery_days_f"], strategy="median"),
            StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["category_ix"], outputCols=["category_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["delivery_days_f", "late", "undelivered", "n_items", "price", "freight", "category_vec"],
                outputCol="features",
            ),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
        ]
    )
    train = data.filter(F.col("label").isNotNull() & ~F.col("in_holdout"))
    model = fit_and_persist(pipeline, train, model_path, "negative_review_classifier")
    scored = model.transform(data)
    return scored.select(
        "order_id",
        vector_to_array("probability")[1].alias("negative_probability"),
        (F.col("prediction") == 1.0).alias("predicted_negative"),
        F.col("label").cast("int").alias("label"),
        "in_holdout",
    )


def delivery_features(t: TrustedTables, parcels: DataFrame) -> DataFrame:
    """``parcels`` with what delivery time depends on: states, distance, category, weight and month.

    ``parcels`` has ``seller_id``, ``category``, ``weight_g``, ``c_zip``, ``customer_state`` and
    ``purchased_at``.
    """
    loc = geolocation_zip_centroids(t).select("zip_prefix", "lat", "lng")
    sellers = t.sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("s_zip"))
    c_loc = loc.select(F.col("zip_prefix").alias("c_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    s_loc = loc.select(F.col("zip_prefix").alias("s_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    distance = great_circle_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    known = {c: F.coalesce(c, F.lit("unknown")) for c in ("customer_state", "seller_state", "category")}
    return (
        parcels.join(sellers, "seller_id", "left")
        .join(c_loc, "c_zip", "left")
        .join(s_loc, "s_zip", "left")
        .withColumns({"distance_km": distance, "purchase_month": F.month("purchased_at").cast("string"), **known})
        .drop("c_lat", "c_lng", "s_lat", "s_lng", "c_zip", "s_zip", "purchased_at", "seller_id")
    )


def past_parcels(t: TrustedTables) -> DataFrame:
    """Parcels of earlier years, each once, with their days to delivery and a held-out flag."""
    products = t.products.select("product_id", F.col("product_weight_g").cast("double").alias("weight_g"))
    parcels = t.past_deliveries.distinct().select(
        "delivery_id", "seller_id", "product_id", "customer_state", F.col("customer_zip_code_prefix").alias("c_zip"),
        F.col("purchase_timestamp").alias("purchased_at"),
        calendar_days("purchase_timestamp", "delivered_timestamp").cast("double").alias("delivery_days"),
        _holdout("delivery_id"),
    )
    described = parcels.join(products, "product_id", "left").join(product_categories(t), "product_id", "left")
    return delivery_features(t, described.drop("product_id"))


def new_orders(t: TrustedTables) -> DataFrame:
    """Orders with a purchase time as parcels of their main seller."""
    main_seller = (
        t.order_items.groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("order_id")
        .agg(F.min_by("seller_id", F.struct((-F.col("n")).alias("a"), "seller_id")).alias("seller_id"))
    )
    customers = t.customers.dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("c_zip")
    )
    orders = (
        current_rows(t.shop_orders)
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at"))
        .join(customers, "customer_id", "left")
        .join(main_seller, "order_id", "left")
        .join(_main_category(t).select("order_id", "category", "weight_g"), "order_id", "left")
    )
    return delivery_features(t, orders.drop("customer_id"))


def fit_delivery_days(parcels: DataFrame, reg_param: float = 0.01, model_path: str | None = None) -> PipelineModel:
    """Ridge regression of days to delivery, from delivered parcels that are not held out."""
    kinds, numbers = ["customer_state", "seller_state", "category", "purchase_month"], ["distance_km", "weight_g"]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=numbers, outputCols=[f"{c}_f" for c in numbers], strategy="median"),
            StringIndexer(inputCols=kinds, outputCols=[f"{c}_ix" for c in kinds], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in kinds], outputCols=[f"{c}_vec" for c in kinds], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_vec" for c in kinds] + [f"{c}_f" for c in numbers], outputCol="features"),
            LinearRegression(labelCol="delivery_days", featuresCol="features", regParam=reg_param),
        ]
    )
    train = parcels.filter("delivery_days >= 0 AND NOT in_holdout")
    return fit_and_persist(pipeline, train, model_path, "delivery_days_forecast")


def delivery_days_forecast(t: TrustedTables, model_path: str | None = None) -> DataFrame:
    """Expected days to delivery of every order, ``order_id, predicted_days``, learnt from earlier years' parcels."""
    model = fit_delivery_days(_stored(past_parcels(t)), model_path=model_path)
    scored = model.transform(_stored(new_orders(t)))
    return scored.select("order_id", F.greatest("prediction", F.lit(0.0)).alias("predicted_days"))


def zip_order_weights(t: TrustedTables) -> DataFrame:
    """(zip_prefix, lat, lng, orders): buyer zip centroids weighted by their distinct orders."""
    loc = geolocation_zip_centroids(t).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    per_zip = (
        t.shop_orders.select("order_id", "customer_id")
        .join(t.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_prefix")), "customer_id")
        .groupBy("zip_prefix")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return loc.select("zip_prefix", "lat", "lng").join(per_zip, "zip_prefix")


def delivery_zone_clusters(t: TrustedTables, zones: int = 8) -> DataFrame:
    """Weighted k-means on buyer zip locations: each zip joins its nearest zone centre.

    Returns zip_prefix, lat, lng, orders, zone, center_lat, center_lng.
    """
    points = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        zip_order_weights(t).withColumn("weight", F.col("orders").cast("double"))
    )
    model = KMeans(k=zones, seed=SEED, weightCol="weight", maxIter=50, tol=1e-6).fit(points)
    centers = model.clusterCenters()
    center_lat = F.element_at(F.array(*[F.lit(float(c[0])) for c in centers]), F.col("zone") + 1)
    center_lng = F.element_at(F.array(*[F.lit(float(c[1])) for c in centers]), F.col("zone") + 1)
    return (
        model.transform(points)
        .withColumnRenamed("prediction", "zone")
        .select("zip_prefix", "lat", "lng", "orders", "zone", center_lat.alias("center_lat"), center_lng.alias("center_lng"))
    )


def _trusted(spark: SparkSession, source_dir: str) -> TrustedTables:
    return TrustedTables.from_raw(spark, source_dir)


def run_negative_review_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_review_classifier(_trusted(spark, source_dir))


def run_delivery_days_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_days_forecast(_trusted(spark, source_dir))


def run_delivery_zone_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_zone_clusters(_trusted(spark, source_dir))
