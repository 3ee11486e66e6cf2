"""The session and the intermediate tables that operators keep in shared storage."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import fleetlens
from fleetlens.config import prepare_session, run_folder, table_path

#: Tasks get their texts in batches of about this size.  Counted in rows alone, a batch
#: grows with its texts, and an executor holds several copies of it for each task.
BATCH_BYTES = 4 << 20

_shipped: set[str] = set()


def prepared(spark: SparkSession) -> SparkSession:
    """The session, ready for jobs whose tasks import this package: executors get a copy of it once."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(fleetlens.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return prepared(spark).read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    What follows reads the files, so a lost executor costs no recomputation
    of ``df`` and several readers share one computation.
    """
    folder = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``text`` named by their place, so that no column added later can clash."""
    return docs.toDF(*("text" if c == "text" else f"column_{k}" for k, c in enumerate(docs.columns)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
