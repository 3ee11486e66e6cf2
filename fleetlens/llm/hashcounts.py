"""Which hashes do several documents share, and how many hold each?

Tasks send the distinct hashes of many documents together, as packed arrays by
hash range, instead of a row for each hash; the tasks that gather a range count them.
There are as many ranges as the input needs, so none grows with it.
The answer has a fixed size whatever the input's: a bitmap of hashes that two or
more documents hold (on very large inputs more bits are set by chance, which
costs time but never loses a shared hash), and a table of how frequent they are, in
which the most frequent hash of a slot speaks for all, so no frequent one is ever missing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, written
from fleetlens.llm.text import freeing

LEAST_RANGE_BITS = 9
MOST_RANGE_BITS = 24
RANGE_BYTES = 16 << 20  # of text, for each range
REST_BITS = 32
BITMAP_BITS = 28
CLASS_BITS = 24
SEEN_BITS = 27
FREQUENT = 8
SENT_TOGETHER = 1_000_000


def range_bits(text_bytes: int) -> int:
    """Binary logarithm of the number of hash ranges for that much text."""
    return min(MOST_RANGE_BITS, max(LEAST_RANGE_BITS, (text_bytes // RANGE_BYTES).bit_length()))


def _pack(hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], bits: int):
    """``hashes_of`` gives arrays that hold each hash once for each document."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held) >> np.uint64(64 - bits - REST_BITS), return_counts=True)
        held.clear()
        parts = (values >> np.uint64(REST_BITS)).astype(np.int32)
        first = np.flatnonzero(np.diff(parts, prepend=-1))
        columns = [[x.tobytes() for x in np.split(v.astype(np.uint32), first[1:])] for v in (values & np.uint64(0xFFFFFFFF), counts)] if len(first) else [[], []]
        return pa.RecordBatch.from_arrays([pa.array(parts[first]), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "hashes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                held.append(hashes)
                if sum(map(len, held)) >= SENT_TOGETHER:
                    yield packed(held)
        if held:
            yield packed(held)

    return run


def _count(bits: int, ranked: bool):
    """The range's part of the bitmap and, if ``ranked``, of the table of frequencies, both compressed."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = (np.frombuffer(b"".join(frame[c]), dtype=np.uint32) for c in ("hashes", "counts"))
        order = np.argsort(hashes, kind="stable")
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint32(1)))
        counts, hashes = np.add.reduceat(counts, first, dtype=np.int64), hashes[first]
        slot = lambda chosen, size: hashes[chosen].astype(np.int64) >> (REST_BITS + bits - size)
        shared = np.zeros(1 << (BITMAP_BITS - bits), dtype=bool)
        shared[slot(counts > 1, BITMAP_BITS)] = True
        classes = np.zeros(1 << (CLASS_BITS - bits) if ranked else 0, dtype=np.uint8)
        if ranked:
            often = counts >= FREQUENT
            np.maximum.at(classes, slot(often, CLASS_BITS), np.log2(counts[often]).astype(np.uint8))
        packed = [zlib.compress(x.tobytes(), 1) for x in (np.packbits(shared, bitorder="little"), classes)]
        return pd.DataFrame({"part": [key[0]], "bits": packed[:1], "classes": packed[1:]})

    return run


def _unpacked(packed: bytes) -> Bitmap:
    return Bitmap(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))


@dataclass
class Bitmap:
    """Which 64-bit values were seen, by their remainder: never false if a value was.

    It travels compressed, as most are nearly empty.
    """

    packed: np.ndarray

    def holds(self, values: np.ndarray) -> np.ndarray:
        at = values.astype(np.int64, copy=False) & (8 * len(self.packed) - 1)
        return (self.packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0

    def __reduce__(self):
        return _unpacked, (zlib.compress(self.packed, 1),)


def _unpacked_counts(bitmap: Bitmap, classes: bytes) -> HashCounts:
    return HashCounts(bitmap, np.frombuffer(zlib.decompress(classes), dtype=np.uint8))


@dataclass
class HashCounts:
    """``bitmap`` of shared hashes; ``classes``, the binary logarithm of the largest count in each slot, 0 below ``FREQUENT``."""

    bitmap: Bitmap
    classes: np.ndarray

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Whether two documents may hold each hash; never false if they do."""
        return self.bitmap.holds(hashes >> np.uint64(64 - BITMAP_BITS))

    def frequency_class(self, hashes: np.ndarray) -> np.ndarray:
        """At least the binary logarithm of each frequent hash's count; the same for equal hashes anywhere."""
        return self.classes[(hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]

    def __reduce__(self):
        return _unpacked_counts, (self.bitmap, zlib.compress(self.classes, 1))


def count_hashes(texts: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], text_bytes: int, ranked: bool = False) -> HashCounts:
    """Count the hashes of the one text column of ``texts``, of ``text_bytes`` in all, over all its rows.

    Only with ``ranked`` does the result have frequency classes.
    """
    bits = range_bits(text_bytes)
    packed = texts.mapInArrow(freeing(_pack(hashes_of, bits)), "part int, hashes binary, counts binary")
    parts = packed.groupBy("part").applyInPandas(_count(bits, ranked), "part int, bits binary, classes binary")
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    classes = np.zeros(1 << CLASS_BITS if ranked else 0, dtype=np.uint8)
    for part in parts.collect():
        for whole, own in ((bitmap, part.bits), (classes, part.classes)):
            own = np.frombuffer(zlib.decompress(own), dtype=np.uint8)
            whole[part.part * len(own) : (part.part + 1) * len(own)] = own
    return HashCounts(Bitmap(bitmap), classes)


def _place(value: Column) -> Column:
    """The bit of ``value`` among 2^27; Spark's bitmaps count from 1."""
    return value.bitwiseAND(F.lit((1 << SEEN_BITS) - 1)) + 1


def _bitmap_parts(rows: DataFrame, value: Column) -> DataFrame:
    """``bucket`` and ``bits`` of each part of the bitmap in which a bit is set."""
    parts = rows.select(_place(value).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    return parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def bitmap_of(rows: DataFrame, value: Column) -> Bitmap:
    """The ``value`` of each row, in 2^27 bits.

    The size is fixed; with very many rows more bits are set by chance.
    """
    packed = np.zeros((1 << SEEN_BITS) // 8, dtype=np.uint8)
    found = _bitmap_parts(rows, value).toArrow()
    for bucket, bits in zip(found.column("bucket").to_pylist(), found.column("bits"), strict=True):
        own = np.frombuffer(bits.as_buffer(), dtype=np.uint8)
        packed[(bucket - 1) * len(own) : bucket * len(own)] = own
    return Bitmap(packed)


def with_seen(df: DataFrame, rows: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a column ``name``: whether ``rows`` may hold the row's 64-bit ``key``; never false if they do.

    ``rows`` go to the tasks as a bitmap of at most 16 MB, so no row of ``df`` is shuffled.
    """
    bucket, bits = free_name(df, "_bucket"), free_name(df, "_bits")
    parts = written(_bitmap_parts(rows, F.col(key)), "seen-keys").toDF(bucket, bits)
    place = F.bitmap_bit_position(_place(F.col(key)))
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0
    found = df.withColumn(bucket, F.bitmap_bucket_number(_place(F.col(key)))).join(F.broadcast(parts), bucket, "left")
    return found.select(*df.columns, F.coalesce(is_set, F.lit(False)).alias(name))
