"""Congestion classifiers: logistic regression, naive Bayes and a decision tree.

The label is 1 when a vehicle is slower than 15 km/h in rush hours.  All
three use the five features of ``fleetlens.ml.features``; speed itself is a
feature only on request, since the label is derived from it.  Naive Bayes
needs non-negative inputs, so its features are min-max scaled with the train
rows' extremes and clamped to [0, 1] for unseen rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.ml.features import TIME_SECONDS, IndexedModel, feature_names, indexed_rows, scaler

LOGISTIC = "logistic"
BAYES = "bayes"
TREE = "tree"
MODELS = (LOGISTIC, BAYES, TREE)


def _assembler(include_speed: bool, time_feature: str) -> VectorAssembler:
    names = feature_names(time_feature) + (["speed"] if include_speed else [])
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="skip")


def preparation(kinds, include_speed: bool = False, time_feature: str = TIME_SECONDS) -> list:
    """Assembly plus the scalers the requested classifiers need (after the indexes)."""
    unknown = set(kinds) - set(MODELS)
    if unknown:
        raise ValueError(f"unknown classifiers {sorted(unknown)}; expected some of {MODELS}")
    stages = [_assembler(include_speed, time_feature)]
    if LOGISTIC in kinds or TREE in kinds:
        stages.append(scaler())
    if BAYES in kinds:
        stages.append(MinMaxScaler(inputCol="features", outputCol="minmax_features"))
    return stages


def classifier(kind: str, reg_param: float = 0.3, elastic_net_param: float = 0.8):
    if kind == LOGISTIC:
        return LogisticRegression(
            featuresCol="scaled_features", labelCol="congestion", maxIter=10, regParam=reg_param,
            elasticNetParam=elastic_net_param, threshold=0.5, family="binomial",
        )
    if kind == TREE:
        return DecisionTreeClassifier(
            featuresCol="scaled_features", labelCol="congestion", maxDepth=5, impurity="gini", seed=42
        )
    if kind == BAYES:
        return NaiveBayes(featuresCol="unit_features", labelCol="congestion", smoothing=1.0, modelType="multinomial")
    raise ValueError(f"unknown classifier {kind!r}; expected one of {MODELS}")


def clamp_unit(df: DataFrame, source: str = "minmax_features", target: str = "unit_features") -> DataFrame:
    """Clamp every vector element to [0, 1] (rows outside the train range)."""
    clamped = F.transform(vector_to_array(F.col(source)), lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))
    return df.withColumn(target, array_to_vector(clamped))


def _clamped(rows: DataFrame, kinds) -> DataFrame:
    return clamp_unit(rows) if BAYES in kinds else rows


class CongestionModel:
    """A fitted classifier with the feature preparation it was trained on."""

    def __init__(self, kind: str, prep: IndexedModel, model):
        self.kind, self.prep, self.model = kind, prep, model

    def transform(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(_clamped(self.prep.transform(rows), [self.kind]))
        return out.withColumn("prediction", F.col("prediction").cast("int"))

    def save(self, path: str) -> None:
        self.prep.save(f"{path}/preparation")
        self.model.write().save(f"{path}/model")

    @classmethod
    def load(cls, spark, kind: str, path: str) -> "CongestionModel":
        from pyspark.ml.classification import (
            DecisionTreeClassificationModel,
            LogisticRegressionModel,
            NaiveBayesModel,
        )

        loader = {LOGISTIC: LogisticRegressionModel, BAYES: NaiveBayesModel, TREE: DecisionTreeClassificationModel}
        return cls(kind, IndexedModel.load(spark, f"{path}/preparation"), loader[kind].load(f"{path}/model"))


def fit_congestion_models(train: DataFrame, kinds=MODELS, include_speed: bool = False,
                          time_feature: str = TIME_SECONDS, reg_param: float = 0.3,
                          elastic_net_param: float = 0.8) -> dict:
    """Fit the preparation once on the train rows, then each requested classifier on it.

    ``reg_param`` and ``elastic_net_param`` set the logistic penalty; the
    defaults are strong enough to zero every coefficient on weak features,
    which gives a model that always predicts 0.
    """
    kinds = list(kinds)
    prep, rows = indexed_rows(train, time_feature)
    prep.pipeline = Pipeline(stages=preparation(kinds, include_speed, time_feature)).fit(rows)
    prepared = _clamped(prep.pipeline.transform(rows), kinds)
    return {
        kind: CongestionModel(kind, prep, classifier(kind, reg_param, elastic_net_param).fit(prepared))
        for kind in kinds
    }


def fit_congestion_model(train: DataFrame, kind: str, include_speed: bool = False,
                         time_feature: str = TIME_SECONDS, reg_param: float = 0.3,
                         elastic_net_param: float = 0.8) -> CongestionModel:
    return fit_congestion_models(train, [kind], include_speed, time_feature, reg_param, elastic_net_param)[kind]
