"""Training rows, the reproducible split and the five-number feature vector.

* The split hashes the row's seven raw texts: MD5 of ``'42:' + key``; a row is
  ``train`` when the first four hex digits sort below ``cccd`` (about 80%).
  It depends only on the row's content, so it is the same for any
  partitioning, order or rerun, and exact copies land on the same side.
* Features, in order: latitude, longitude, time of day (seconds since
  midnight by default, or a frequency index of the per-second text key),
  vehicle index and line index.  Indexes rank values by frequency in the
  training rows (most frequent 0, ties by code point); unseen or null values
  take the next free index, so scoring never stops on a new vehicle.

Each index is a table, not a dictionary on the driver: it is ranked with a
distributed sort (``dense_index``), saved beside the fitted stages, and
attached to rows by a join that Spark broadcasts when its size allows and
shuffles otherwise, so the number of vehicles may grow without bound while the
small table of lines is still broadcast.  Rows to fit on get their indexes once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import run_folder
from fleetlens.functions.timekeys import congestion_flag, seconds_of_day, time_key
from fleetlens.operators.cleaning import complete_pings
from fleetlens.operators.ranking import dense_index
from fleetlens.schema import PING_COLUMNS, RAW_COLUMNS

SPLIT_SEED = 42
TRAIN_BELOW = "cccd"
TIME_SECONDS = "seconds"
TIME_INDEXED = "indexed"

CATEGORY_COLUMNS = {"bus_id": "bus_index", "bus_line": "line_index"}


def split_key(raw_columns=RAW_COLUMNS) -> Column:
    return F.concat_ws(",", *[F.col(c) for c in raw_columns])


def split_label(key: Column, seed: int = SPLIT_SEED, train_below: str = TRAIN_BELOW) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    prefix = F.substring(digest, 1, len(train_below))
    return F.when(prefix < F.lit(train_below), F.lit("train")).otherwise(F.lit("test"))


def with_split(typed_with_raw: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Complete pings with their ``split``; needs the raw text columns (``type_pings(keep=...)``)."""
    raw = [f"raw_{c}" if f"raw_{c}" in typed_with_raw.columns else c for c in RAW_COLUMNS]
    rows = complete_pings(typed_with_raw)
    return rows.select(*PING_COLUMNS, split_label(split_key(raw), seed).alias("split"))


def random_split(rows: DataFrame, weights=(0.8, 0.2), seed: int = SPLIT_SEED) -> list[DataFrame]:
    """Spark's seeded random split; unlike ``with_split`` it depends on the input's partitioning."""
    return rows.randomSplit(list(weights), seed)


def with_time_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("seconds_of_day", seconds_of_day("event_time").cast("double")).withColumn(
        "time_key", time_key("event_time")
    )


def with_congestion(rows: DataFrame) -> DataFrame:
    return rows.withColumn("congestion", congestion_flag())


def feature_names(time_feature: str = TIME_SECONDS) -> list[str]:
    time_col = "seconds_of_day" if time_feature == TIME_SECONDS else "time_index"
    return ["latitude", "longitude", time_col, "bus_index", "line_index"]


def category_columns(time_feature: str = TIME_SECONDS) -> dict:
    """Categorical input columns and the index columns they become."""
    columns = dict(CATEGORY_COLUMNS)
    if time_feature == TIME_INDEXED:
        columns["time_key"] = "time_index"
    return columns


def category_table(train: DataFrame, columns=tuple(CATEGORY_COLUMNS)) -> DataFrame:
    """Per feature, each distinct non-null value with its train frequency and its index."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        train.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return dense_index(counts, "feature", [F.col("frequency").desc(), F.col("value").asc()])


INDEX_SCHEMA = "value string, frequency bigint, idx double"


def write_indexes(table: DataFrame, path: str) -> None:
    """Save a ``category_table`` with a folder for each feature."""
    table.select("feature", *(x.split()[0] for x in INDEX_SCHEMA.split(", "))).write.partitionBy("feature").parquet(path)


def read_indexes(spark: SparkSession, path: str, sizes: dict) -> dict:
    """The index of each feature in ``sizes``; a feature without values has no folder."""
    return {
        c: spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/feature={c}") if size else spark.createDataFrame([], INDEX_SCHEMA)
        for c, size in sizes.items()
    }


class IndexedModel:
    """Category indexes (a table for each column) attached by joins, followed by fitted pipeline stages."""

    def __init__(self, indexes: dict, sizes: dict, columns: dict, pipeline: PipelineModel | None):
        self.indexes, self.sizes, self.columns, self.pipeline = indexes, sizes, columns, pipeline

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add one index column per category; absent values get the next free index."""
        for column, out in self.columns.items():
            key = f"_key_{column}"
            table = self.indexes[column].select(F.col("value").alias(key), F.col("idx").alias(out))
            rows = rows.join(table, rows[column].cast("string") == table[key], "left").drop(key)
            rows = rows.withColumn(out, F.coalesce(F.col(out), F.lit(float(self.sizes.get(column, 0)))))
        return rows

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(self.attach(rows))

    def save(self, path: str) -> None:
        tables = [table.withColumn("feature", F.lit(column)) for column, table in self.indexes.items()]
        write_indexes(reduce(DataFrame.unionByName, tables), f"{path}/indexes")
        meta = [(c, out, int(self.sizes.get(c, 0))) for c, out in self.columns.items()]
        spark = tables[0].sparkSession
        spark.createDataFrame(meta, "feature string, output string, size bigint").coalesce(1).write.json(f"{path}/categories")
        self.pipeline.write().save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IndexedModel":
        meta = spark.read.schema("feature string, output string, size bigint").json(f"{path}/categories").collect()
        columns = {r.feature: r.output for r in meta}
        sizes = {r.feature: r["size"] for r in meta}
        return cls(read_indexes(spark, f"{path}/indexes", sizes), sizes, columns, PipelineModel.load(f"{path}/pipeline"))


def indexed_rows(train: DataFrame, time_feature: str = TIME_SECONDS) -> tuple[IndexedModel, DataFrame]:
    """A model with the categories of ``train`` but no stages yet, and ``train`` with its indexes, written once."""
    spark, columns = train.sparkSession, category_columns(time_feature)
    folder = run_folder(spark, "category_indexes")
    write_indexes(category_table(train, tuple(columns)), folder)
    written = spark.read.schema(f"{INDEX_SCHEMA}, feature string").parquet(folder)
    sizes = dict.fromkeys(columns, 0) | dict(written.groupBy("feature").count().collect())
    model = IndexedModel(read_indexes(spark, folder, sizes), sizes, columns, None)
    return model, model.attach(train).checkpoint(eager=True)


def fit_indexed(train: DataFrame, stages: list, time_feature: str = TIME_SECONDS) -> IndexedModel:
    """Rank categories on the train rows, attach them, and fit ``stages`` on the result."""
    model, rows = indexed_rows(train, time_feature)
    model.pipeline = Pipeline(stages=stages).fit(rows)
    return model


def assembler(time_feature: str = TIME_SECONDS) -> VectorAssembler:
    return VectorAssembler(inputCols=feature_names(time_feature), outputCol="features", handleInvalid="skip")


def scaler() -> StandardScaler:
    """Divide by the training rows' sample deviation, without centring (0 when the deviation is 0)."""
    return StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)


def feature_stages(time_feature: str = TIME_SECONDS, scaled: bool = True) -> list:
    stages = [assembler(time_feature)]
    if scaled:
        stages.append(scaler())
    return stages


def fit_features(train: DataFrame, time_feature: str = TIME_SECONDS, scaled: bool = True) -> IndexedModel:
    return fit_indexed(train, feature_stages(time_feature, scaled), time_feature)
