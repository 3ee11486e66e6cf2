"""Jobs over a folder of corpus tables: each takes the session and the folder.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``),
``benchmark`` (``item_id, text``), ``labels`` (``doc_id, quality, toxic``) and
``pages`` (``page_id, url, html``) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import run_folder
from fleetlens.llm import (
    decontaminate, language_model, licenses, near_duplicates, packing, phrases, quality, repeats, secrets, shards, token_alignment, toxicity, warc,
)
from fleetlens.llm.tables import table

TOXIC_SCORE = 0.7


def _remainder(divisor: int) -> Column:
    """The document's share of a split: the CRC-32 of its id, as text, by ``divisor``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary, by default the word-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they rest on."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    return decontaminate.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle=4, percent=85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), _remainder(3) == 1
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    return packing.packed_pieces(table(spark, data_dir, "documents"), vocabulary_file(), with_ids=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list the records."""
    pages = table(spark, data_dir, "pages")
    folder = run_folder(spark, "llm/archives")
    warc.write_archives(pages, folder)
    return warc.read_archives(spark, folder, with_payload=False).where("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, learned from six sevenths of them."""
    return language_model.text_log_probabilities(table(spark, data_dir, "documents"), _remainder(7) == 2)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, each with the forest's score; values only as hashes."""
    return secrets.secret_findings(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and similar notices in each document."""
    return licenses.license_labels(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language, the phrases whose words stick together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document; groups only as a hash."""
    files = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    return token_alignment.aligned_tokens(table(spark, data_dir, "documents"), *files, with_groups=False).drop("groups")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of each document among 24 shards of nearly equal bytes.

    A document weighs the bytes of its text and 8 for its length.
    """
    size = shards.text_bytes(F.col("text")) + 8
    return shards.balanced_shards(table(spark, data_dir, "documents"), 24, size).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
