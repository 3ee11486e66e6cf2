"""Quality rules whose cutoffs carry a guarantee against false rejections.

Fixed base rules drop very short and very repetitive texts.  On top of them a
learned rule rejects a text whose *excess* is above a cutoff: each signal
(symbols, capitals, exclamation marks, repeated words, repeated lines, mean word
length) is divided by a reference limit, and the excess is the largest of these.
How strict the cutoff may be is decided per stratum (the language) on labelled
texts: the cutoffs are tested from lenient to strict, each by an exact binomial
test of "more than ``max_false_rejections`` of the good texts would go", and
testing stops at the first that isn't refuted.  Testing in a fixed order needs
no correction within a stratum; across strata the error level is divided by
their number.  So, with probability ``1 - error``, no stratum loses more than
the stated share of good texts.

A null or empty text has no words and fails the base rules.  A null language is
a stratum of its own; a stratum with too few labels to certify any cutoff keeps
only the base rules.  Repeated labels of one document count once, and a
document is good only if all of them say so.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx
from fleetlens.llm.tables import written

#: Reference limits of the signals, as shares of words, letters or lines.
SYMBOLS_PER_WORD = 0.3
CAPITALS_PER_LETTER = 0.3
EXCLAMATIONS_PER_WORD = 0.3
REPEATED_WORDS = 0.3
REPEATED_LINES = 0.3
LONGEST_MEAN_WORD = 20.0

#: Cutoffs of the excess, from lenient to strict.
CUTOFFS = (8.0, 5.7, 4.0, 2.8, 2.0, 1.4, 1.0, 0.7, 0.5)

SIGNALS_SCHEMA = (
    "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, excess double"
)

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTERS = _CAPITALS | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's part."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated_lines(chunk: tx.Chunk, words: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier line of the row."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.union1d(chunk.offsets[:-1], breaks + 1)
    starts = starts[starts < len(chunk.data)]
    ends = np.append(starts[1:], len(chunk.data))
    ends = ends - (chunk.data[ends - 1] == 10) if len(ends) else ends
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    row = np.searchsorted(chunk.offsets, starts, side="right") - 1
    keys = tx.span_hashes(tx.CASED[chunk.data], starts, ends) + tx.mix(row.astype(np.uint64))
    _, where = np.unique(keys, return_index=True)
    lines = np.bincount(row, minlength=chunk.rows)
    return lines, lines - np.bincount(row[where], minlength=chunk.rows)


def _repeated_words(chunk: tx.Chunk, words: tx.Words, size: int = 3) -> np.ndarray:
    """Words in windows of ``size`` words that the row holds twice or more."""
    hashes = tx.span_hashes(tx.CASED[chunk.data], words.starts, words.ends)
    row, start, end = tx.windows(words.first, size, short=False)
    keys = tx.span_hashes(hashes, start, end) + tx.mix(row.astype(np.uint64))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(size):
        covered[start[repeated] + k] = True
    return _per_row(covered, words.first)


def _signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in tx.chunks(batch.column(2)):
            words = tx.words(chunk)
            n_words = words.counts
            n_symbols = _per_row(_SYMBOLS[chunk.data], chunk.offsets)
            word_chars = _per_row(_CHARACTERS[chunk.data] & tx.SPACED[chunk.data], chunk.offsets)
            lines, dup_lines = _repeated_lines(chunk, words)
            repeat_words = _repeated_words(chunk, words)
            some = np.maximum(n_words, 1)
            excess = np.max([
                n_symbols / some / SYMBOLS_PER_WORD,
                _per_row(_CAPITALS[chunk.data], chunk.offsets)
                / np.maximum(_per_row(_LETTERS[chunk.data], chunk.offsets), 1) / CAPITALS_PER_LETTER,
                _per_row(chunk.data == 33, chunk.offsets) / some / EXCLAMATIONS_PER_WORD,
                repeat_words / some / REPEATED_WORDS,
                dup_lines / np.maximum(lines, 1) / REPEATED_LINES,
                word_chars / some / LONGEST_MEAN_WORD,
            ], axis=0)
            rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], *map(pa.array, (n_words, word_chars, n_symbols, dup_lines, repeat_words, excess))],
                names=["doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "excess"],
            )


def text_signals(docs: DataFrame) -> DataFrame:
    """Counts and the excess of each text, with its language as ``stratum``; one row per input row."""
    chosen = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("unknown")).alias("stratum"), "text")
    return chosen.mapInArrow(_signals, SIGNALS_SCHEMA)


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X, summed from the mean's side outwards."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1.0 - binomial_at_most(n - k - 1, n, 1 - p)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total, i = 0.0, k
    while i >= 0 and term > total * 1e-17:
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p)
        i -= 1
    return min(1.0, total)


def certified_cutoffs(
    signals: DataFrame, labels: DataFrame, max_false_rejections: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The strictest certified cutoff of each stratum that has one.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Texts that the base
    rules drop are left out: they are gone whatever the cutoff.
    """
    good = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    held = signals.where(~base_failed()).join(good.select("doc_id"), "doc_id")
    counts = held.groupBy("stratum").agg(
        F.count("*").alias("good"), F.array(*[F.count_if(F.col("excess") > c) for c in CUTOFFS]).alias("rejected")
    )
    strata = max(1, signals.select(F.count_distinct("stratum")).first()[0])

    def certify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for stratum, n, rejected in frame.itertuples(index=False):
                chosen = None
                for cutoff, k in zip(CUTOFFS, rejected, strict=True):
                    if binomial_at_most(int(k), int(n), max_false_rejections) > error / strata:
                        break
                    chosen = cutoff
                if chosen is not None:
                    found.append((stratum, chosen, int(n)))
            yield pd.DataFrame(found, columns=["stratum", "cutoff", "good_labels"])

    return counts.mapInPandas(certify, "stratum string, cutoff double, good_labels long")


def base_failed():
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, max_false_rejections: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Signals, ``base_failed`` and ``kept`` for each document; see the module's text."""
    signals = written(text_signals(docs), "quality-signals")
    cutoffs = written(certified_cutoffs(signals, labels, max_false_rejections, error), "quality-cutoffs")
    judged = signals.join(cutoffs, "stratum", "left").withColumn("base_failed", base_failed())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(F.col("excess") > F.col("cutoff"), F.lit(False))).alias("kept"),
        "stratum", "excess", "cutoff",
    )
