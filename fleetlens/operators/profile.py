"""Column profiles: missing values, distinct values and numeric summaries.

Each profile is one aggregation over the input (all columns at once), then an
``inline`` of an array of structs turns the single wide row into one row per
column, so the input is scanned once whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.timekeys import seconds_of_day

# A theta sketch of 2^12 entries is exact for up to 4,096 distinct values and about 1.6 % off beyond.
THETA_LG_K = 12


def _long_form(wide: DataFrame, columns: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    """Turn ``<column>__<field>`` columns of one row into one row per column."""
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").cast(t).alias(f) for f, t in fields])
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def null_counts(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows where the typed value is null (NaN is a value), and the total row count."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}__null_count") for c in columns]
    wide = typed.agg(*aggs, F.count(F.lit(1)).alias("_total"))
    wide = wide.select("*", *[F.col("_total").alias(f"{c}__total_rows") for c in columns])
    return _long_form(wide, columns, [("null_count", "bigint"), ("total_rows", "bigint")])


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct non-null values per column (doubles compare by value)."""
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(f"{c}__distinct_count") for c in columns])
    return _long_form(wide, columns, [("distinct_count", "bigint")])


def sketch_key(c: Column, data_type: T.DataType) -> Column:
    """A sketchable value that is equal exactly when the column values are equal."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    return c.cast("string")


def approx_distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cheap distinct-value estimates per column, the same for any split or order of the input.

    One mergeable theta sketch is kept per column, all in one pass.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in columns:
        key = sketch_key(F.col(c), types[c])
        estimate = F.theta_sketch_estimate(F.theta_sketch_agg(key, THETA_LG_K))
        aggs.append(estimate.cast("bigint").alias(f"{c}__distinct_estimate"))
    wide = df.agg(*aggs)
    return _long_form(wide, columns, [("distinct_estimate", "bigint")])


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, minimum and maximum."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    fields = [("count", "bigint"), ("mean", "double"), ("stddev", "double"), ("min", "double"), ("max", "double")]
    return _long_form(wide, columns, fields)


def column_profile(pings: DataFrame) -> DataFrame:
    """Profile of the training columns: latitude, longitude, speed and seconds of day."""
    with_seconds = pings.withColumn("seconds_of_day", seconds_of_day("event_time"))
    return numeric_profile(with_seconds, ["latitude", "longitude", "speed", "seconds_of_day"])
