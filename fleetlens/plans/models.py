"""Model jobs: training rows, features, speed regression and congestion classifiers.

Training rows are the complete pings of ``ping_records`` with a content-hash
split.  Before any fit they are written once to the checkpoint folder, so the
iterative fits re-read compact Parquet rather than re-parsing text, and an
executor lost mid-fit recomputes from that copy.  Saved models live in a
versioned store below the shared work folder, one store per input table.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import prepare_session, run_folder, table_path, work_root
from fleetlens.ml import congestion as cg
from fleetlens.ml.features import (
    CATEGORY_COLUMNS,
    TIME_SECONDS,
    category_table,
    fit_features,
    with_congestion,
    with_split,
    with_time_features,
)
from fleetlens.ml.metrics import binary_quality, per_label_quality, regression_metrics
from fleetlens.ml.speed import baseline_fit, fit_speed_model, load_speed_model, save_speed_model, scorable_pings
from fleetlens.ml.store import LAYOUT, latest_version, save_version
from fleetlens.operators.cleaning import complete_pings
from fleetlens.plans.pings import COMPLETE_PINGS_SQL, TYPED_PINGS_WITH_RAW_SQL, typed_pings
from fleetlens.sources.logs import read_log_lines, type_log_lines

# ---------------------------------------------------------------- result SQL

_COMPLETE_WITH_RAW_SQL = (
    f"SELECT * FROM ({TYPED_PINGS_WITH_RAW_SQL}) AS t WHERE speed <= 120 AND latitude BETWEEN -28 AND -18 "
    "AND longitude BETWEEN -48 AND -38 AND event_time IS NOT NULL AND bus_id IS NOT NULL AND bus_line IS NOT NULL"
)
TRAIN_TEST_SPLIT_SQL = (
    "SELECT event_time, bus_id, bus_line, latitude, longitude, speed, "
    "CASE WHEN substr(md5('42:' || ping_date || ',' || ping_time || ',' || raw_bus_id || ',' || raw_bus_line "
    "|| ',' || raw_latitude || ',' || raw_longitude || ',' || raw_speed), 1, 4) < 'cccd' THEN 'train' "
    f"ELSE 'test' END AS split FROM ({_COMPLETE_WITH_RAW_SQL}) AS c"
)
_TRAIN_SQL = f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) AS s WHERE split = 'train'"
CATEGORY_INDEX_SQL = (
    "SELECT feature, value, frequency, CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, "
    "value) - 1 AS DOUBLE) AS idx FROM ("
    f"SELECT 'bus_id' AS feature, bus_id AS value, count(*) AS frequency FROM ({_TRAIN_SQL}) AS t GROUP BY bus_id "
    f"UNION ALL SELECT 'bus_line', bus_line, count(*) FROM ({_TRAIN_SQL}) AS t GROUP BY bus_line) AS f"
)
_SECONDS_SQL = "CAST(hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time) AS DOUBLE)"
_BASELINE_ROWS_SQL = f"SELECT split, speed, {_SECONDS_SQL} AS x FROM ({TRAIN_TEST_SPLIT_SQL}) AS s"
SPEED_BASELINE_FIT_SQL = (
    "SELECT r.split, count(*) AS rows, any_value(f.intercept) AS intercept, any_value(f.slope) AS slope, "
    "sqrt(avg(power(r.speed - (f.intercept + f.slope * r.x), 2))) AS rmse, "
    "avg(abs(r.speed - (f.intercept + f.slope * r.x))) AS mae, "
    "CASE WHEN var_pop(r.speed) > 0 THEN 1 - sum(power(r.speed - (f.intercept + f.slope * r.x), 2)) / "
    "(var_pop(r.speed) * count(*)) END AS r2 "
    f"FROM ({_BASELINE_ROWS_SQL}) AS r, (SELECT regr_slope(speed, x) AS slope, regr_intercept(speed, x) AS intercept "
    f"FROM ({_BASELINE_ROWS_SQL}) AS t WHERE split = 'train') AS f GROUP BY r.split"
)
CONGESTION_SHARE_BY_LINE_SQL = (
    "SELECT bus_line, count(*) AS pings, count(*) FILTER (WHERE congestion = 1) AS congested, "
    "(count(*) FILTER (WHERE congestion = 1)) / count(*) AS share FROM ("
    "SELECT *, CASE WHEN speed < 15 AND (hour(event_time) IN (7, 8) OR hour(event_time) BETWEEN 14 AND 17) "
    f"THEN 1 ELSE 0 END AS congestion FROM ({COMPLETE_PINGS_SQL}) AS p) AS l GROUP BY bus_line"
)

# ---------------------------------------------------------------- helpers


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Versioned model store for models fitted on this folder's ``ping_records``."""
    digest = _digest(table_path(data_dir, "ping_records"))
    return f"{work_root(spark)}/fleetlens/models/{name}/{LAYOUT}/{digest}"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete pings with their reproducible ``split``."""
    return with_split(typed_pings(spark, data_dir, keep_raw=True))


def fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with time features, written once to the checkpoint folder."""
    return with_time_features(training_rows(spark, data_dir)).checkpoint(eager=True)


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


# ---------------------------------------------------------------- feature jobs


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete pings split about 80/20 by a hash of their raw text."""
    return training_rows(spark, data_dir)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle and line indexes by frequency in the train rows, most frequent first."""
    table = category_table(_train(fit_rows(spark, data_dir)), tuple(CATEGORY_COLUMNS))
    return table.select("feature", "value", "frequency", "idx")


def feature_vectors(spark: SparkSession, data_dir: str, time_feature: str = TIME_SECONDS) -> DataFrame:
    """The five-number feature vector and speed label of every training-input row."""
    rows = fit_rows(spark, data_dir)
    model = fit_features(_train(rows), time_feature, scaled=False)
    return model.transform(rows).select(
        "event_time", "bus_id", "bus_line", "split",
        vector_to_array("features").alias("features"), F.col("speed").alias("label"),
    )


def scaled_features(spark: SparkSession, data_dir: str, time_feature: str = TIME_SECONDS) -> DataFrame:
    """Features divided by the train rows' sample deviation, without centring."""
    rows = fit_rows(spark, data_dir)
    model = fit_features(_train(rows), time_feature, scaled=True)
    return model.transform(rows).select(
        "event_time", "bus_id", "bus_line", "split",
        vector_to_array("scaled_features").alias("scaled_features"), F.col("speed").alias("label"),
    )


def seeded_sample(spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Bernoulli sample of the training rows: each row kept with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return complete_pings(typed_pings(spark, data_dir)).sample(withReplacement=False, fraction=fraction, seed=seed)


# ---------------------------------------------------------------- speed model jobs


def train_speed_model(spark: SparkSession, data_dir: str):
    """Fit the speed pipeline on train rows and save it; returns (model, rows)."""
    rows = fit_rows(spark, data_dir)
    model = fit_speed_model(_train(rows))
    save_speed_model(spark, model, model_dir(spark, data_dir, "speed"))
    return model, rows


def speed_model(spark: SparkSession, data_dir: str):
    """The latest saved speed model for this folder, trained first if none was saved."""
    prepare_session(spark)
    model = load_speed_model(spark, model_dir(spark, data_dir, "speed"))
    if model is None:
        model, _ = train_speed_model(spark, data_dir)
    return model


def speed_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the speed model; RMSE, MAE and R^2 per split."""
    model, rows = train_speed_model(spark, data_dir)
    return regression_metrics(model.transform(rows)).select("split", "rows", "rmse", "mae", "r2")


def speed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted speed of every held-out row from the saved speed model."""
    model = speed_model(spark, data_dir)
    test = with_time_features(training_rows(spark, data_dir)).where(F.col("split") == "test")
    return model.transform(test).select("event_time", "bus_id", "bus_line", "speed", "prediction")


def speed_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of speed on seconds of day (train rows), errors per split."""
    return baseline_fit(fit_rows(spark, data_dir))


SCORED_COLUMNS = ("event_time", "bus_id", "bus_line", "latitude", "longitude", "speed", "prediction")


def score_table_speed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Score the typed daily-log pings in batch with the saved speed model, into a table."""
    model = speed_model(spark, data_dir)
    target = target or run_folder(spark, "scored_pings")
    pings = type_log_lines(read_log_lines(spark, table_path(data_dir, "log_lines")))
    scored = model.transform(scorable_pings(pings)).select(*SCORED_COLUMNS)
    scored.write.mode("append").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- congestion jobs


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_congestion(fit_rows(spark, data_dir))


def train_congestion_model(spark: SparkSession, data_dir: str, kind: str, rows: DataFrame | None = None):
    rows = labelled_rows(spark, data_dir) if rows is None else rows
    model = cg.fit_congestion_model(_train(rows), kind)
    save_version(spark, model_dir(spark, data_dir, f"congestion-{kind}"), model.save)
    return model, rows


def congestion_model(spark: SparkSession, data_dir: str, kind: str):
    """The latest saved classifier of ``kind`` for this folder, trained first if none was saved."""
    rows = labelled_rows(spark, data_dir)
    path = latest_version(spark, model_dir(spark, data_dir, f"congestion-{kind}"))
    if path is None:
        return train_congestion_model(spark, data_dir, kind, rows)
    return cg.CongestionModel.load(spark, kind, path), rows


def _congestion_quality(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    model, rows = train_congestion_model(spark, data_dir, kind)
    return binary_quality(model.transform(rows))


def congestion_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic classifier of congestion; quality on both splits."""
    return _congestion_quality(spark, data_dir, cg.LOGISTIC)


def congestion_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on min-max scaled features; quality on both splits."""
    return _congestion_quality(spark, data_dir, cg.BAYES)


def congestion_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini decision tree; quality on both splits."""
    return _congestion_quality(spark, data_dir, cg.TREE)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers on held-out rows: per-label precision, recall, F-measure, accuracy.

    The feature preparation is fitted once and shared by the three classifiers.
    """
    rows = labelled_rows(spark, data_dir)
    test = rows.where(F.col("split") == "test")
    fitted = cg.fit_congestion_models(_train(rows), cg.MODELS)
    scored = None
    for kind, model in fitted.items():
        part = model.transform(test).select(F.lit(kind).alias("model"), "congestion", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    return per_label_quality(scored)


def true_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows where the saved logistic classifier correctly flags congestion."""
    model, rows = congestion_model(spark, data_dir, cg.LOGISTIC)
    test = rows.where(F.col("split") == "test")
    hits = model.transform(test).where((F.col("congestion") == 1) & (F.col("prediction") == 1))
    return hits.select("event_time", "bus_id", "bus_line", "speed")


def congestion_share_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of congested training rows per line: the label's base rate by route."""
    rows = with_congestion(complete_pings(typed_pings(spark, data_dir)))
    agg = rows.groupBy("bus_line").agg(
        F.count(F.lit(1)).alias("pings"), F.count_if(F.col("congestion") == 1).alias("congested")
    )
    return agg.withColumn("share", F.col("congested") / F.col("pings"))


def latest_speed_model_path(spark: SparkSession, data_dir: str) -> str | None:
    return latest_version(spark, model_dir(spark, data_dir, "speed"))

