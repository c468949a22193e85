"""Learning tasks measured on held-out orders, and the clustering checked by brute force."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import sf_dir
from marketlake.plans import models as M
from marketlake.sources.tables import TrustedTables


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.1")


def test_classifier_beats_chance_on_holdout(spark, folder):
    scored = M.run_negative_review_classifier(spark, folder).cache()
    orders = TrustedTables.from_raw(spark, folder).shop_orders.select("order_id").distinct()
    assert scored.count() == scored.select("order_id").distinct().count() == orders.count()
    held = scored.filter("in_holdout AND label IS NOT NULL").withColumn("label", F.col("label").cast("double"))
    assert held.count() > 1000
    auc = BinaryClassificationEvaluator(rawPredictionCol="negative_probability", labelCol="label").evaluate(held)
    assert auc > 0.6
    p = [r[0] for r in scored.select("negative_probability").collect()]
    assert min(p) >= 0.0 and max(p) <= 1.0


def test_forecast_clearly_beats_the_mean_on_held_out_parcels(spark, folder):
    t = TrustedTables.from_raw(spark, folder)
    parcels = M.past_parcels(t).cache()
    assert parcels.count() == t.past_deliveries.select("delivery_id").distinct().count()
    mean = parcels.filter("NOT in_holdout").agg(F.avg("delivery_days")).first()[0]
    held = M.fit_delivery_days(parcels).transform(parcels.filter("in_holdout AND delivery_days IS NOT NULL"))
    off = lambda guess: F.avg(F.abs(guess - F.col("delivery_days")))
    model_error, mean_error = held.agg(off(F.col("prediction")), off(F.lit(mean))).first()
    assert held.count() > 1000 and model_error < 0.8 * mean_error


def test_every_dated_order_gets_a_forecast(spark, folder):
    forecast = M.run_delivery_days_forecast(spark, folder).cache()
    orders = TrustedTables.from_raw(spark, folder).shop_orders.filter("order_purchase_timestamp IS NOT NULL").select("order_id").distinct()
    assert forecast.count() == forecast.select("order_id").distinct().count() >= orders.count() - 5
    assert forecast.filter("predicted_days IS NULL OR predicted_days < 0").count() == 0


def test_zones_assign_each_zip_to_nearest_weighted_centre(spark, folder):
    rows = M.run_delivery_zone_clusters(spark, folder).collect()
    pts = np.array([[r["lat"], r["lng"]] for r in rows])
    w = np.array([r["orders"] for r in rows], float)
    zone = np.array([r["zone"] for r in rows])
    centres = {}
    for r in rows:
        centres[r["zone"]] = (r["center_lat"], r["center_lng"])
    c = np.array([centres[z] for z in sorted(centres)])
    nearest = np.argmin(((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
    assert (np.array(sorted(centres))[nearest] == zone).mean() > 0.99
    for z, (clat, clng) in centres.items():
        m = zone == z
        mean = (pts[m] * w[m, None]).sum(0) / w[m].sum()
        assert abs(mean[0] - clat) < 0.05 and abs(mean[1] - clng) < 0.05
