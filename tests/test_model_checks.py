"""Jobs without result SQL, checked against an independent computation of the same thing."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleetlens.ml import congestion as cg
from fleetlens.ml.metrics import binary_quality, regression_metrics
from fleetlens.plans import models, pings
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def test_feature_vectors_use_the_category_index(spark):
    index = {(r.feature, r.value): r.idx for r in models.category_index(spark, FOLDER).collect()}
    sizes = {f: sum(1 for k in index if k[0] == f) for f in ("bus_id", "bus_line")}
    for r in models.feature_vectors(spark, FOLDER).collect():
        t = r.event_time
        # Time of day, vehicle index and line index; unseen values take the next free index.
        expected = [
            float(t.hour * 3600 + t.minute * 60 + t.second),
            index.get(("bus_id", r.bus_id), float(sizes["bus_id"])),
            index.get(("bus_line", r.bus_line), float(sizes["bus_line"])),
        ]
        assert len(r.features) == 5 and r.features[2:] == expected


def test_scaled_features_divide_by_train_deviation(spark):
    from fleetlens.ml.features import fit_features

    rows = models.fit_rows(spark, FOLDER)
    train = rows.where(F.col("split") == "train")
    out = fit_features(train, scaled=True).transform(rows).select(
        "split", vector_to_array("features").alias("x"), vector_to_array("scaled_features").alias("z")
    )
    plain = out.where(F.col("split") == "train")
    deviations = plain.select(*[F.stddev_samp(F.col("x")[i]).alias(f"s{i}") for i in range(5)]).first()
    for r in out.collect():
        for i in range(5):
            s = deviations[f"s{i}"]
            assert math.isclose(r.z[i], 0.0 if not s else r.x[i] / s, rel_tol=1e-9, abs_tol=1e-12)
    assert models.scaled_features(spark, FOLDER).count() == rows.count()


def test_predictions_are_linear_in_scaled_features(spark):
    model = models.speed_model(spark, FOLDER)
    regression = model.pipeline.stages[-1]
    rows = models.fit_rows(spark, FOLDER).where(F.col("split") == "test")
    scored = model.transform(rows).select(vector_to_array("scaled_features").alias("x"), "prediction").collect()
    coef, b = list(regression.coefficients), regression.intercept
    for r in scored:
        assert math.isclose(r.prediction, b + sum(c * v for c, v in zip(coef, r.x)), rel_tol=1e-9, abs_tol=1e-9)
    assert len(scored) == models.speed_predictions(spark, FOLDER).count()


def test_regression_metrics_match_mllib_evaluator(spark):
    model = models.speed_model(spark, FOLDER)
    scored = model.transform(models.fit_rows(spark, FOLDER))
    ours = {r.split: r for r in regression_metrics(scored).collect()}
    for split, r in ours.items():
        part = scored.where(F.col("split") == split)
        for name in ("rmse", "mae", "r2"):
            theirs = RegressionEvaluator(labelCol="speed", predictionCol="prediction", metricName=name).evaluate(part)
            assert math.isclose(getattr(r, name), theirs, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("kind", cg.MODELS)
def test_classification_quality_matches_mllib_evaluator(spark, kind):
    rows = models.labelled_rows(spark, FOLDER)
    model = cg.fit_congestion_model(rows.where(F.col("split") == "train"), kind)
    scored = model.transform(rows).withColumn("label_d", F.col("congestion").cast("double")).withColumn(
        "prediction_d", F.col("prediction").cast("double")
    )
    for r in binary_quality(scored).collect():
        part = scored.where(F.col("split") == r.split)
        evaluator = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction_d")
        assert math.isclose(r.accuracy, evaluator.setMetricName("accuracy").evaluate(part), abs_tol=1e-12)
        for label, ours in ((0.0, r.f1_label0), (1.0, r.f1_label1)):
            theirs = evaluator.setMetricName("fMeasureByLabel").setMetricLabel(label).evaluate(part)
            assert math.isclose(ours, theirs, abs_tol=1e-12)


def test_true_positives_count_the_confusion_cell(spark):
    model, rows = models.congestion_model(spark, FOLDER, cg.LOGISTIC)
    test = model.transform(rows.where(F.col("split") == "test"))
    tp = test.where((F.col("congestion") == 1) & (F.col("prediction") == 1)).count()
    got = models.true_positives(spark, FOLDER)
    assert got.count() == tp
    assert got.where((F.col("speed") >= 15) | ~F.hour("event_time").isin(7, 8, 14, 15, 16, 17)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_estimates_against_exact_counts(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {r.column_name: r.distinct_count for r in pings.distinct_counts(spark, path).collect()}
    estimate = {r.column_name: r.distinct_estimate for r in pings.approx_distinct_counts(spark, path).collect()}
    for column, n in exact.items():
        assert estimate[column] == n if n < 100 else abs(estimate[column] - n) <= 0.1 * n


def test_indexed_time_feature_uses_the_per_second_key(spark):
    from fleetlens.ml.features import TIME_INDEXED, category_table

    rows = models.fit_rows(spark, FOLDER)
    out = models.feature_vectors(spark, FOLDER, time_feature=TIME_INDEXED)
    table = category_table(rows.where(F.col("split") == "train"), ("time_key",))
    index = {r.value: r.idx for r in table.collect()}
    size = float(len(index))
    for r in out.collect():
        key = r.event_time.strftime("%m-%d-%Y %H:%M:%S")
        assert r.features[2] == index.get(key, size)
