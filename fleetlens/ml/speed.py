"""Speed regression: an elastic-net linear model on the five scaled features.

The category indexes, the scaler and the regression are saved together as one
versioned artifact; batch tables and streams are scored by loading it and
calling ``transform`` (a join for the indexes, then the fitted stages), with no
state and no Python UDF.
A plain least-squares fit of speed on time of day serves as a baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.ml.features import TIME_SECONDS, IndexedModel, feature_stages, fit_indexed, with_time_features
from fleetlens.ml.metrics import regression_metrics
from fleetlens.ml.store import latest_version, save_version
from fleetlens.operators.cleaning import region_pings


@dataclass(frozen=True)
class SpeedModelSettings:
    max_iter: int = 10
    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    time_feature: str = TIME_SECONDS


def scorable_pings(typed: DataFrame) -> DataFrame:
    """Pings the speed model can score: clean speed, inside the region, with a GPS time.

    Table and stream scoring both go through this, so the same values always
    get the same features and the same prediction.
    """
    kept = region_pings(typed).where(F.col("event_time").isNotNull())
    return with_time_features(kept)


def speed_stages(settings: SpeedModelSettings = SpeedModelSettings()) -> list:
    """Assembler, scaler and the regression, fitted after the category indexes are attached."""
    regression = LinearRegression(
        featuresCol="scaled_features",
        labelCol="speed",
        predictionCol="prediction",
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param,
        standardization=False,
        fitIntercept=True,
    )
    return feature_stages(settings.time_feature) + [regression]


def fit_speed_model(train: DataFrame, settings: SpeedModelSettings = SpeedModelSettings()) -> IndexedModel:
    """Indexes, scaling and regression, every stage fitted on ``train`` only."""
    return fit_indexed(train, speed_stages(settings), settings.time_feature)


def save_speed_model(spark: SparkSession, model: IndexedModel, model_dir: str) -> str:
    return save_version(spark, model_dir, model.save)


def load_speed_model(spark: SparkSession, model_dir: str) -> IndexedModel | None:
    path = latest_version(spark, model_dir)
    return None if path is None else IndexedModel.load(spark, path)


def speed_quality(model: IndexedModel, rows: DataFrame) -> DataFrame:
    """RMSE, MAE and R^2 of the model's predictions per split."""
    return regression_metrics(model.transform(rows))


def baseline_fit(rows: DataFrame, x: str = "seconds_of_day", y: str = "speed") -> DataFrame:
    """Least squares of ``y`` on ``x`` fitted on train rows, with errors per split.

    The two coefficients come from one aggregation of the train rows and are
    applied as literals; slope, intercept and errors are null when ``x`` is
    constant on the train rows.
    """
    train = rows.where(F.col("split") == "train")
    fit = train.agg(
        F.when(F.var_pop(x) > 0, F.covar_pop(x, y) / F.var_pop(x)).alias("slope"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).first()
    slope = fit["slope"]
    intercept = None if slope is None else fit["my"] - slope * fit["mx"]
    if slope is None:
        prediction = F.lit(None).cast("double")
    else:
        prediction = F.lit(intercept) + F.lit(slope) * F.col(x)
    quality = regression_metrics(rows.withColumn("prediction", prediction), label=y)
    return quality.select(
        "split",
        "rows",
        F.lit(intercept).cast("double").alias("intercept"),
        F.lit(slope).cast("double").alias("slope"),
        F.col("rmse"),
        F.col("mae"),
        F.when(F.lit(slope).isNotNull(), F.col("r2")).alias("r2"),
    )
