"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the five-character strings it holds (ASCII letters in lower
case, other ASCII characters as blanks), hashed to 2^20 slots; how often one
occurs doesn't matter.  Each feature is scaled by its naive Bayes log-count
ratio, the log of how much more often toxic than other texts hold it, and a
logistic regression is fitted on the scaled features.  A feature counts if at least
``LEAST_TEXTS`` labelled texts hold it and one class holds it ``LEAST_RATIO`` times as
often as the other; nearer to 1, its scale would be next to nothing.

The classifier is fitted on at most ``most_rows`` labelled texts of each class,
those with the smallest hash of their id.  Where that leaves out more of one class
than of the other, the intercept is corrected, so scores follow the share of toxic
texts among all labels.  Scoring covers every whole text.  A
null or empty text has no features and gets the score of the intercept.
Repeated labels count as one, toxic if any of them says so; null labels are left out.  Without
labels of both classes there is nothing to tell apart, and every score is the share
of toxic labels, or 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx
from fleetlens.llm.tables import numbered, written

LENGTH = 5
SLOT_BITS = 20
FIT_PARTS = 8
LEAST_TEXTS = 5
LEAST_RATIO = 1.5

_SHOWN = np.arange(256, dtype=np.uint64)
_SHOWN[:128] = [b if 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(128)]


def _slots(chunk: tx.Chunk) -> np.ndarray:
    """Slot of the string that begins at each byte."""
    shown = _SHOWN[chunk.data]
    size = max(0, len(shown) - LENGTH + 1)
    grams = shown[:size].copy()
    for k in range(1, LENGTH):
        grams |= shown[k : k + size] << np.uint64(8 * k)
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _features(chunk: tx.Chunk, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of each distinct feature; only slots flagged in ``wanted``, if given."""
    slots = _slots(chunk)
    at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
    row = np.searchsorted(chunk.offsets, at, side="right") - 1
    inside = at + LENGTH <= chunk.offsets[row + 1]
    keys = np.unique((row[inside] << SLOT_BITS) | slots[at[inside]])
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)


@dataclass
class ToxicityModel:
    """``weights`` has a weight for each slot, 0 for those left out."""

    weights: np.ndarray
    intercept: float

    def scores(self, chunk: tx.Chunk, wanted: np.ndarray) -> np.ndarray:
        row, slot = _features(chunk, wanted)
        sums = np.bincount(row, self.weights[slot], minlength=chunk.rows) + self.intercept
        return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = np.zeros((2, 1 << SLOT_BITS), dtype=np.uint32), np.zeros(2, dtype=np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy().astype(np.int64)
        rows += np.bincount(toxic, minlength=2)
        for chunk in tx.chunks(batch.column(0)):
            row, slot = _features(chunk)
            own = toxic[chunk.first_row + row]
            for k in (0, 1):
                held[k] += np.bincount(slot[own == k], minlength=1 << SLOT_BITS).astype(np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()]), pa.array([held.tobytes()])], names=["rows", "held"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of all tasks, and name the slots that count with their log-count ratios."""
    rows, held = np.zeros(2, dtype=np.int64), np.zeros((2, 1 << SLOT_BITS))
    for batch in batches:
        for own_rows, own_held in zip(*batch.columns, strict=True):
            rows += np.frombuffer(own_rows.as_buffer(), dtype=np.int64)
            held += np.frombuffer(own_held.as_buffer(), dtype=np.uint32).reshape(2, -1)
    slots, ratio = np.empty(0, dtype=np.int64), np.empty(0)
    if rows.all():
        shares = (held + 0.5) / (rows[:, None] + 1)
        ratio = np.log(shares[1] / shares[0])
        slots = np.flatnonzero((held.sum(axis=0) >= LEAST_TEXTS) & (np.abs(ratio) >= np.log(LEAST_RATIO)))
        ratio = ratio[slots]
    yield pa.RecordBatch.from_pydict({"rows": [rows.tolist()], "slots": [slots.tobytes()], "ratio": [ratio.tobytes()]})


def _examples(slots):
    """The class of each text, and its features as places in ``slots``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << SLOT_BITS, dtype=bool)
        wanted[slots.value] = True
        for batch in batches:
            for chunk in tx.chunks(batch.column(0)):
                row, slot = _features(chunk, wanted)
                places = np.searchsorted(slots.value, slot).astype(np.int32)
                parts = np.split(places, np.searchsorted(row, np.arange(1, chunk.rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[chunk.first_row : chunk.first_row + chunk.rows], pa.array([p.tobytes() for p in parts], pa.binary())],
                    names=["toxic", "places"],
                )

    return run


def _fit(ratio):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, toxic = [], []
        for batch in batches:
            toxic.append(batch.column(0).to_numpy())
            places += [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in batch.column(1)]
        weights, intercept = _logistic(places, ratio.value, np.concatenate(toxic).astype(float))
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "intercept": [intercept]})

    return run


def _logistic(slots: list[np.ndarray], scale: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 200, block: int = 1000) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic regression, by accelerated gradient steps.

    ``slots`` holds the features of each row.  A step goes through the rows in
    blocks, so its memory hardly exceeds that of the features.
    """
    size = len(scale)
    blocks = []
    for first in range(0, len(slots), block):
        own = slots[first : first + block]
        blocks.append((slice(first, first + len(own)), np.repeat(np.arange(len(own), dtype=np.int32), [len(x) for x in own]), np.concatenate(own)))
    norms = np.concatenate([np.bincount(row, scale[column] ** 2, minlength=part.stop - part.start) for part, row, column in blocks]) + 1
    rate = 4 / (norms.max() + penalty / len(target))
    share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    w, b = np.zeros(size), float(np.log(share / (1 - share)))
    near_w, near_b = w, b
    for step in range(steps):
        scaled, slope, wrong = scale * near_w, penalty * near_w, np.empty(len(target))
        for part, row, column in blocks:
            sums = np.bincount(row, scaled[column], minlength=part.stop - part.start) + near_b
            wrong[part] = 1 / (1 + np.exp(-np.clip(sums, -50, 50))) - target[part]
            slope = slope + scale * np.bincount(column, wrong[part][row], minlength=size)
        new_w = near_w - rate * slope / len(target)
        new_b = near_b - rate * wrong.mean()
        push = step / (step + 3)
        near_w, near_b = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b = new_w, new_b
    return w * scale, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 15_000) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max((F.col("toxic") != 0).cast("int")).alias("toxic"))
    labelled = dict(labels.groupBy("toxic").count().collect())
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for k in (0, 1)]
    # At most two times most_rows ids, so the texts needn't be shuffled to meet them.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")
    sample = written(sample, "labelled-texts")  # all tasks search the documents, few read what was found
    counts = sample.coalesce(FIT_PARTS).mapInArrow(_count, "rows binary, held binary")
    chosen = counts.repartition(1).mapInArrow(_choose, "rows array<long>, slots binary, ratio binary").first()
    others, toxic = chosen.rows if chosen else (0, 0)
    weights = np.zeros(1 << SLOT_BITS)
    if not (others and toxic):
        share = toxic / max(1, others + toxic)
        return ToxicityModel(weights, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    slots, ratio = np.frombuffer(chosen.slots, dtype=np.int64), np.frombuffer(chosen.ratio)
    context = docs.sparkSession.sparkContext
    examples = written(sample.coalesce(FIT_PARTS).mapInArrow(_examples(context.broadcast(slots)), "toxic int, places binary"), "labelled-features")
    # At most two times most_rows rows of numbers: one task holds them, and the driver only gets the weights.
    fitted = examples.coalesce(1).mapInArrow(_fit(context.broadcast(ratio)), "weights binary, intercept double").first()
    weights[slots] = np.frombuffer(fitted.weights)
    per_other, per_toxic = (max(1.0, labelled[k] / most_rows) for k in (0, 1))  # labels for each one in the sample
    return ToxicityModel(weights, fitted.intercept + float(np.log(per_toxic / per_other)))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = model.value.weights != 0
        for batch in batches:
            for chunk in tx.chunks(batch.column("text")):
                rows = batch.slice(chunk.first_row, chunk.rows)
                scores = pa.array(model.value.scores(chunk, wanted))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], scores], names=rows.schema.names)

    return run


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; an input column of that name is replaced."""
    docs = docs.drop("toxicity").withColumn("toxicity", F.lit(0.0))
    known = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_score(known), docs.schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more; other rows stay as they are."""
    own = numbered(docs)
    return with_toxicity(own, model).where(F.col("toxicity") < limit).select(*own.columns).toDF(*docs.columns)
