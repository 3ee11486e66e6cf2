"""Model quality computed from predictions with one grouped aggregation per split.

Regression: RMSE, MAE and R^2 (about each split's own mean).  Classification:
accuracy and per-label precision, recall and F-measure from confusion counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "speed", prediction: str = "prediction",
                       by: str = "split") -> DataFrame:
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_ss_res"),
        F.sum(F.abs(err)).alias("_abs"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    n = F.col("rows")
    ss_tot = F.col("_var") * n
    return agg.select(
        by,
        "rows",
        F.sqrt(F.col("_ss_res") / n).alias("rmse"),
        (F.col("_abs") / n).alias("mae"),
        F.when(ss_tot > 0, 1 - F.col("_ss_res") / ss_tot).alias("r2"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion(scored: DataFrame, label: str, prediction: str, by: list[str]) -> DataFrame:
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def binary_quality(scored: DataFrame, label: str = "congestion", prediction: str = "prediction",
                   by: str = "split") -> DataFrame:
    """Per split: rows, positives, accuracy and the F-measure of each label."""
    c = confusion(scored, label, prediction, [by])
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return c.select(
        by,
        "rows",
        (tp + fn).alias("positives"),
        ((tp + tn) / F.col("rows")).alias("accuracy"),
        _f1(p0, r0).alias("f1_label0"),
        _f1(p1, r1).alias("f1_label1"),
    )


def per_label_quality(scored: DataFrame, label: str = "congestion", prediction: str = "prediction",
                      by: str = "model") -> DataFrame:
    """Per group and label (0, 1): rows, support, precision, recall, F-measure and accuracy."""
    c = confusion(scored, label, prediction, [by])
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    accuracy = (tp + tn) / F.col("rows")
    rows = F.array(
        F.struct(
            F.lit(0).alias("label"),
            (tn + fp).alias("support"),
            _ratio(tn, tn + fn).alias("precision"),
            _ratio(tn, tn + fp).alias("recall"),
        ),
        F.struct(
            F.lit(1).alias("label"),
            (tp + fn).alias("support"),
            _ratio(tp, tp + fp).alias("precision"),
            _ratio(tp, tp + fn).alias("recall"),
        ),
    )
    exploded = c.select(by, "rows", accuracy.alias("accuracy"), F.inline(rows))
    return exploded.select(
        by,
        F.col("label").cast("int").alias("label"),
        "rows",
        "support",
        "precision",
        "recall",
        _f1(F.col("precision"), F.col("recall")).alias("f_measure"),
        "accuracy",
    )


def hourly_errors(scored: DataFrame, guess: float | None) -> DataFrame:
    """Errors of ``prediction`` for each hour of ``event_time``, beside those of one constant ``guess``."""
    error = F.col("prediction") - F.col("speed")
    return scored.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg((F.lit(guess).cast("double") - F.col("speed")) ** 2)).alias("baseline_rmse"),
    )
