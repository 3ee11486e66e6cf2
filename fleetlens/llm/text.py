"""Words, word windows and their hashes for whole Arrow batches of texts.

Tasks see their documents as Arrow batches; these helpers cut a batch into
chunks of half a megabyte (a longer text is a chunk of its own) and find all
words of a chunk with a handful of numpy passes over its UTF-8 bytes.  A null
text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Bytes of words that only ASCII white space separates.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def byte_values(seed: int, fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z if ``fold_case``."""
    values = np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def freeing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function for ``mapInArrow``, that gives its memory back to the system at the end.

    Workers live on after a task.  What Arrow and the C library keep for later use
    would be missing to the executor beside them.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only glibc has it.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return whole


CASED = byte_values(1, False)
FOLDED = byte_values(1, True)
#: A second, independent hash, to confirm what the first one finds.
FOLDED_CHECK = byte_values(2, True)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if length <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``hashes_between`` makes the hash of any span of ``values``."""
    sums = np.empty(len(values) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values * _power_table(_MULTIPLIER, len(values))[: len(values)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span; equal spans hash equally wherever they stand."""
    spans = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def hashes_of_length(sums: np.ndarray, length: int, first: int = 0) -> np.ndarray:
    """The hashes of all spans of ``length`` values, from the running sums from value ``first`` on."""
    spans = sums[length:] - sums[:-length]
    spans *= _power_table(_INVERSE, first + len(sums))[first : first + len(spans)]
    return mix(spans + np.uint64(length * 0xD6E8FEB86659FD93 % (1 << 64)))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``values``; equal spans hash equally wherever they stand."""
    return hashes_between(running_sums(values), starts, ends)


@dataclass
class Chunk:
    """Consecutive rows of a batch: their UTF-8 bytes and where each row's begin."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of at most ``most`` bytes, or one longer text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield Chunk(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


@dataclass
class Words:
    """Byte spans of all words of a chunk; row r has words ``first[r]`` to ``first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(chunk: Chunk, alphabet: np.ndarray = SPACED) -> Words:
    """Maximal runs of bytes of ``alphabet`` within each row."""
    data, offsets = chunk.data, chunk.offsets
    inside = alphabet[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][np.diff(offsets) > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def windows(first: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of each window of ``size`` words.

    With ``short``, a row of fewer words, but not none, is one window.
    """
    counts = np.diff(first)
    each = np.where(counts >= size, counts - size + 1, (counts > 0) & short)
    row = np.repeat(np.arange(len(counts)), each)
    start = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + first[row]
    return row, start, np.minimum(start + size, first[row + 1])
