"""Prepare a corpus for training: filter, deduplicate, clean and pack documents.

Each stage takes the session, the documents left so far and the folder of the
other tables, and returns documents with the same columns; the last one
returns packed pieces.  ``run`` writes each stage's result to shared storage and reads it back, so a
lost executor never sets a run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import decontaminate, jobs, near_duplicates, packing, secrets, toxicity
from fleetlens.llm.tables import prepared, table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model, jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    prepared(spark)
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return decontaminate.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask."""
    prepared(spark)
    return secrets.without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    prepared(spark)
    return packing.packed_pieces(docs, jobs.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
