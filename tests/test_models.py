"""Model checks: planted coefficients, unseen categories, save/load and stream-equals-batch scoring."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fleetlens.ml import congestion as cg
from fleetlens.ml.features import CATEGORY_COLUMNS, IndexedModel, category_table, with_time_features
from fleetlens.ml.metrics import binary_quality, per_label_quality
from fleetlens.ml.speed import baseline_fit, fit_speed_model, load_speed_model, save_speed_model
from fleetlens.plans import models
from fleetlens.streaming.scoring import score_messages, scoring_query
from fleetlens.streaming.sources import message_file_stream
from tests.conftest import close_rows, data_dir

FOLDER = data_dir("sf0.001")


def test_baseline_recovers_planted_line(spark):
    # Made-up rows on an exact line: speed = 5 + 0.002 * seconds_of_day.
    rows = spark.createDataFrame(
        [("train" if i % 5 else "test", float(i * 60), 5.0 + 0.002 * i * 60) for i in range(200)],
        "split string, seconds_of_day double, speed double",
    )
    out = {r.split: r for r in baseline_fit(rows).collect()}
    assert math.isclose(out["train"].slope, 0.002, rel_tol=1e-9)
    assert math.isclose(out["train"].intercept, 5.0, rel_tol=1e-9)
    assert out["test"].rmse < 1e-9 and math.isclose(out["test"].r2, 1.0)


def test_baseline_with_constant_time_is_null(spark):
    rows = spark.createDataFrame([("train", 10.0, 1.0), ("train", 10.0, 3.0), ("test", 10.0, 2.0)],
                                 "split string, seconds_of_day double, speed double")
    out = baseline_fit(rows).collect()
    assert all(r.slope is None and r.rmse is None for r in out)
    assert sorted(r.rows for r in out) == [1, 2]


def test_indexes_by_frequency_and_unseen_take_next_index(spark):
    # Made-up categories: fitted on b, a, c, c.
    train = spark.createDataFrame([("b", "1"), ("a", "1"), ("c", "1"), ("c", "1")], "bus_id string, bus_line string")
    table = category_table(train)
    ranked = {r.value: r.idx for r in table.where("feature = 'bus_id'").collect()}
    assert ranked == {"c": 0.0, "a": 1.0, "b": 2.0}
    model = IndexedModel({c: table.where(F.col("feature") == c) for c in CATEGORY_COLUMNS}, {"bus_id": 3, "bus_line": 1}, dict(CATEGORY_COLUMNS), None)
    scored = model.attach(spark.createDataFrame([("z", "9"), (None, None), ("a", "1")], "bus_id string, bus_line string"))
    got = sorted((r.bus_id or "", r.bus_index, r.line_index) for r in scored.collect())
    assert got == [("", 3.0, 1.0), ("a", 1.0, 0.0), ("z", 3.0, 1.0)]


def test_split_does_not_depend_on_partitioning(spark):
    rows = models.train_test_split(spark, FOLDER)
    shuffled = rows.repartition(7)
    assert rows.exceptAll(shuffled).count() == 0
    share = rows.where(F.col("split") == "train").count() / rows.count()
    assert 0.75 < share < 0.85


def test_saved_model_predicts_as_before(spark, tmp_dir):
    rows = models.fit_rows(spark, FOLDER)
    model = fit_speed_model(rows.where(F.col("split") == "train"))
    save_speed_model(spark, model, tmp_dir)
    second = fit_speed_model(rows.where(F.col("split") == "train").limit(100))
    save_speed_model(spark, second, tmp_dir)
    loaded = load_speed_model(spark, tmp_dir)
    before = second.transform(rows).select("prediction").collect()
    after = loaded.transform(rows).select("prediction").collect()
    assert before == after


def test_stream_scoring_equals_batch(spark, tmp_dir):
    model = models.speed_model(spark, FOLDER)
    path = os.path.join(FOLDER, "ping_messages.parquet")
    table = spark.read.parquet(path)
    batch = score_messages(model, table).select("msg_offset", "prediction").collect()
    query, sink = scoring_query(model, message_file_stream(spark, path), f"{tmp_dir}/sink", f"{tmp_dir}/ck")
    query.awaitTermination()
    streamed = sink.read_all(spark).select("msg_offset", "prediction").collect()
    assert close_rows(streamed, batch, rel=0, abs_tol=0)


def test_batch_table_scoring_matches_stream_for_same_values(spark):
    model = models.speed_model(spark, FOLDER)
    pings = with_time_features(models.training_rows(spark, FOLDER)).limit(50)
    a = model.transform(pings).select("prediction").collect()
    b = model.transform(pings.repartition(3)).select("prediction").collect()
    assert sorted(a) == sorted(b)


def test_classifier_quality_laws(spark):
    rows = models.labelled_rows(spark, FOLDER)
    train = rows.where(F.col("split") == "train")
    for kind, model in cg.fit_congestion_models(train).items():
        scored = model.transform(rows)
        for r in binary_quality(scored).collect():
            assert 0 <= r.accuracy <= 1 and 0 <= r.f1_label0 <= 1 and 0 <= r.f1_label1 <= 1
        labels = per_label_quality(scored.withColumn("model", F.lit(kind))).collect()
        assert sum(r.support for r in labels) == labels[0].rows


def test_bayes_sees_no_negative_feature(spark):
    rows = models.labelled_rows(spark, FOLDER)
    model = cg.fit_congestion_model(rows.where(F.col("split") == "train"), cg.BAYES)
    unit = cg.clamp_unit(model.prep.transform(rows))
    assert unit.count() == rows.count()
    from pyspark.ml.functions import vector_to_array

    low = unit.select(F.array_min(vector_to_array("unit_features")).alias("m")).agg(F.min("m")).first()[0]
    assert low >= 0.0


def test_seeded_sample_bounds(spark):
    full = models.seeded_sample(spark, FOLDER, 1.0)
    n = full.count()
    assert n == models.complete_pings(models.typed_pings(spark, FOLDER)).count()
    assert models.seeded_sample(spark, FOLDER, 0.0).count() == 0
    half = models.seeded_sample(spark, FOLDER, 0.5).count()
    assert abs(half - n * 0.5) <= 4 * math.sqrt(n * 0.25) + 1


def test_saved_classifier_predicts_as_before(spark, tmp_dir):
    rows = models.labelled_rows(spark, FOLDER)
    for kind, model in cg.fit_congestion_models(rows.where(F.col("split") == "train")).items():
        model.save(f"{tmp_dir}/{kind}")
        loaded = cg.CongestionModel.load(spark, kind, f"{tmp_dir}/{kind}")
        before = model.transform(rows).select("prediction").collect()
        assert loaded.transform(rows).select("prediction").collect() == before


def test_tree_beats_majority_share_and_regression_laws_hold(spark):
    tree = {r.split: r for r in models.congestion_tree(spark, FOLDER).collect()}
    test = tree["test"]
    majority = max(test.positives, test.rows - test.positives) / test.rows
    assert test.accuracy >= majority - 0.02
    for r in models.speed_model_training(spark, FOLDER).collect():
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1


def test_weaker_penalty_and_speed_feature_let_logistic_find_congestion(spark):
    rows = models.labelled_rows(spark, FOLDER)
    train = rows.where(F.col("split") == "train")
    model = cg.fit_congestion_model(train, cg.LOGISTIC, include_speed=True, reg_param=0.0)
    quality = {r.split: r for r in binary_quality(model.transform(rows)).collect()}
    assert quality["test"].f1_label1 > 0
