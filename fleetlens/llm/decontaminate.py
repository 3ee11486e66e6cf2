"""Find benchmark passages in training texts, and remove them or their documents.

Texts are compared by their words: ASCII letters and digits, lower-cased, and
everything beyond ASCII.  Each benchmark item gives its windows of 13 words (an
item of fewer words is one window).  Their hashes are broadcast as a sorted
set, a task looks up every window of its texts in it, and a second independent
hash confirms each hit.

The benchmark is broadcast in blocks of at most ``BLOCK_WINDOWS`` windows.  One
block is the usual case; a larger benchmark takes one pass over the texts for
each block, with the hits so far kept in a table, so the size of a broadcast
never depends on the benchmark's.

Null and empty texts have no words and no hits.  Items with a null id still mark
words, but aren't listed; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx
from fleetlens.llm.tables import numbered, written

WINDOW = 13
BLOCK_WINDOWS = 1_000_000

WINDOWS_SCHEMA = "size int, hash long, proof long, item_id string"


def _window_hashes(chunk: tx.Chunk, words: tx.Words, values: np.ndarray) -> np.ndarray:
    return tx.span_hashes(values[chunk.data], words.starts, words.ends)


def _benchmark_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tx.chunks(batch.column(1)):
                words = tx.words(chunk, tx.ALPHANUMERIC)
                row, start, end = tx.windows(words.first, size)
                hashes, proofs = (tx.span_hashes(_window_hashes(chunk, words, v), start, end).view(np.int64) for v in (tx.FOLDED, tx.FOLDED_CHECK))
                ids = batch.column(0).take(pa.array(row + chunk.first_row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((end - start).astype(np.int32)), pa.array(hashes), pa.array(proofs), ids], names=["size", "hash", "proof", "item_id"]
                )

    return run


class WindowSet:
    """Benchmark windows of one block, sorted by hash for each window size."""

    def __init__(self, rows: pa.Table):
        self.items = rows.column("item_id").to_pylist()
        size, hashes, proofs = (rows.column(c).to_numpy() for c in ("size", "hash", "proof"))
        self.by_size = {}
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            own = own[np.argsort(hashes[own], kind="stable")]
            self.by_size[int(n)] = hashes[own], proofs[own], own

    def hits(self, hashes: np.ndarray, proofs: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Row, first word, end and item of each window found, for each size."""
        for n, (known, proof, items) in self.by_size.items():
            row, start, end = tx.windows(first, n, short=False)
            keys = tx.span_hashes(hashes, start, end).view(np.int64)
            at = np.searchsorted(known, keys)
            found = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == keys)
            row, start, end, keys, at = row[found], start[found], end[found], keys[found], at[found]
            proved = tx.span_hashes(proofs, start, end).view(np.int64)
            # Items that share a window stand side by side in the sorted set.
            while len(at):
                right = proof[at] == proved
                yield row[right], start[right], end[right], items[at[right]]
                at = at + 1
                more = at < len(known)
                more[more] = known[at[more]] == keys[more]
                row, start, end, keys, at, proved = (x[more] for x in (row, start, end, keys, at, proved))


def _flagged_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _scan(windows, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        for batch in batches:
            for chunk in tx.chunks(batch.column("text")):
                words = tx.words(chunk, tx.ALPHANUMERIC)
                rows = batch.slice(chunk.first_row, chunk.rows)
                hit = np.zeros(len(words.starts) + 1, dtype=np.int32)
                items: dict[int, set[str]] = {}
                for row, start, end, item in known.hits(_window_hashes(chunk, words, tx.FOLDED), _window_hashes(chunk, words, tx.FOLDED_CHECK), words.first):
                    np.add.at(hit, start, 1)
                    np.add.at(hit, end, -1)
                    for r, i in np.unique(np.stack([row, item]), axis=1).T.tolist():
                        if known.items[i] is not None:
                            items.setdefault(r, set()).add(known.items[i])
                flags = np.cumsum(hit)[:-1] > 0
                spans: list[list[int]] = [[] for _ in range(chunk.rows)]
                for r in np.unique(np.searchsorted(words.first, np.flatnonzero(flags), side="right") - 1).tolist():
                    own = slice(words.first[r], words.first[r + 1])
                    spans[r] = np.stack(_flagged_runs(flags[own]), axis=1).ravel().tolist()
                for r, before in enumerate(rows.column("hit_spans").to_pylist()):
                    if before:
                        flags = np.zeros(words.counts[r], dtype=bool)
                        for a, b in zip((both := before + spans[r])[::2], both[1::2], strict=True):
                            flags[a:b] = True
                        spans[r] = np.stack(_flagged_runs(flags), axis=1).ravel().tolist()
                for r, before in enumerate(rows.column("items").to_pylist()):
                    if before:
                        items.setdefault(r, set()).update(before)
                new = {
                    "n_words": pa.array(words.counts),
                    "hit_spans": pa.array(spans, pa.list_(pa.int32())),
                    "items": pa.array([sorted(items.get(r, ())) for r in range(chunk.rows)], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c) for c in names], names=names)

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, block: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with its words counted and its benchmark passages marked.

    Adds ``n_words``, ``hit_spans`` (first word and end of each marked run, one
    after the other) and ``items`` (ids of the items found, sorted as text);
    input columns of these names are replaced.  One row for each input row.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hit_spans", "items")
    columns = docs.columns
    windows = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(_benchmark_windows(size), WINDOWS_SCHEMA)
    windows = written(windows.distinct(), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block))
    marked = docs.select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_spans"), F.array().cast("array<string>").alias("items")
    )
    for k in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == k).toArrow()
        known = spark.sparkContext.broadcast(WindowSet(own))
        marked = marked.mapInArrow(tx.freeing(_scan(known, marked.columns)), marked.schema)
        if k + 1 < blocks:
            marked = written(marked, "benchmark-hits")
    return marked.select(*columns, "n_words", "hit_spans", "items")


def hit_words():
    """Number of marked words, from ``hit_spans``."""
    return F.aggregate(
        F.transform("hit_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )


def contaminated():
    """Whether marked words make up a twentieth of the text or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; other rows stay as they are."""
    own = numbered(docs)
    return benchmark_hits(own, benchmark).where(~contaminated()).select(*own.columns).toDF(*docs.columns)


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        texts = batch.column("text").to_pylist()
        for chunk in tx.chunks(batch.column("text")):
            words = tx.words(chunk, tx.ALPHANUMERIC)
            for r, spans in enumerate(batch.column("hit_spans")[chunk.first_row : chunk.first_row + chunk.rows].to_pylist()):
                if spans:
                    text, base, kept, at = chunk.text(r), int(chunk.offsets[r]), [], 0
                    for a, b in zip(spans[::2], spans[1::2], strict=True):
                        kept.append(text[at : int(words.starts[words.first[r] + a]) - base])
                        at = int(words.ends[words.first[r] + b - 1]) - base
                    texts[chunk.first_row + r] = b"".join([*kept, text[at:]]).decode()
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names=names)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with each marked passage cut out of its text; every row stays."""
    own = numbered(docs)
    marked = benchmark_hits(own, benchmark)
    return marked.mapInArrow(_cut_spans, marked.schema).select(*own.columns).toDF(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document: words, marked words, items found and the verdict."""
    return benchmark_hits(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "items",
    )

