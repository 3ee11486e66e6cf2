"""Remove passages that an earlier document already has, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller ``doc_id``.  Equal strings are found with suffix arrays:

0. Of equal texts only that with the smallest ``doc_id`` takes part; the others lose
   everything if they have ``LENGTH`` bytes.
1. Each string's key is the smallest hash of the short strings in it, so equal
   strings have equal keys wherever they stand, and neighbours mostly share one.  A
   *segment* is a stretch of text whose strings have the same key.
2. Keys that only one document has are left out (``hashcounts``).  A key's only
   segment shares strings with its own copies alone, so its smallest ``doc_id`` owns them all.
3. The segments of all other keys meet in shards.  A shard sorts all suffixes of its segments by
   induced sorting: suffixes are classified, the leftmost smaller ones are sorted by
   their substrings' names, and their order induces that of all others.  Common prefixes,
   computed in text order up to ``LENGTH``, give the groups of equal strings and the
   smallest document of each.
   A key whose segments exceed ``KEY_BYTES``, such as one at the edge of a passage that very
   many documents quote, doesn't go to a shard: its segments are split into single
   strings, and the smallest document of each is found by aggregation.
4. Documents look up their segments and cut what an earlier document has.

A null text is empty.  Documents with a null id neither lose nor claim anything,
and rows with equal ids don't affect each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx
from fleetlens.llm.hashcounts import bitmap_of, count_hashes
from fleetlens.llm.tables import written

LENGTH = 50
KEY_LENGTH = 18
SHARD_BYTES = 4 << 20
KEY_BYTES = 1 << 20
BLOCK = 1 << 15


def _single_strings(row: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte and number of strings (1) of each string in the given segments."""
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(row, count), np.repeat(first, count) + inside, np.ones(len(inside), dtype=np.int64)


def _segments(chunk: tx.Chunk, sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first byte, number of strings and key of each segment; ``sums`` are those of the chunk."""
    short, offsets = min(KEY_LENGTH, length), chunk.offsets
    size = len(chunk.data) - length + 1
    if size <= 0:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64))
    smallest = np.empty(size, dtype=np.uint64)
    for at in range(0, size, BLOCK):  # pieces that fit into a processor's cache
        keys = tx.hashes_of_length(sums[at : min(at + BLOCK, size) + length], short, at)
        width, reach = length - short + 1, 1
        while 2 * reach <= width:  # the smallest of 2, 4, 8, ... neighbours
            keys = np.minimum(keys[:-reach], keys[reach:])
            reach *= 2
        if width > reach:
            keys = np.minimum(keys[: reach - width], keys[width - reach :])
        smallest[at : at + BLOCK] = keys
    keys = smallest
    new = np.empty(size, dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    # Segments end with their row's last string.
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    new[0] = True
    new[offsets[:-1][offsets[:-1] < size]] = True
    new[ends[ends < size]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, size))
    row = np.searchsorted(offsets, first, side="right") - 1
    kept = first + length <= offsets[row + 1]
    return row[kept], first[kept], count[kept], keys[first[kept]]


def _sums(chunk: tx.Chunk) -> np.ndarray:
    return tx.running_sums(tx.CASED[chunk.data])


def _names(sums: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    return tx.hashes_between(sums, first, first + count + length - 1).view(np.int64)


def _first_copies(batches: Iterator[pa.RecordBatch], first) -> Iterator[pa.RecordBatch]:
    """Rows whose last column is in the bitmap ``first``."""
    for batch in batches:
        yield batch.filter(pa.array(first.value.holds(batch.column(batch.num_columns - 1).to_numpy())))


def _send_segments(counts, first_copies, length: int, mixed=None, large=None):
    """Each distinct segment of a chunk with its smallest and largest document.

    With ``mixed``, a bitmap of keys, only those keys' segments, and their bytes;
    keys in the bitmap ``large`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(batches, first_copies):
            for chunk in tx.chunks(batch.column(1)):
                sums = _sums(chunk)
                row, first, count, keys = _segments(chunk, sums, length)
                wanted = counts.value.shared(keys)
                if mixed is not None:
                    wanted &= mixed.value.holds(keys.view(np.int64))
                if large is not None:
                    wanted &= ~large.value.holds(keys.view(np.int64))
                row, first, count, keys = row[wanted], first[wanted], count[wanted], keys[wanted]
                if not len(row):
                    continue
                docs = batch.column(0).to_numpy()[chunk.first_row + row]
                names = _names(sums, first, count, length)
                order = np.lexsort([docs, names])
                new = np.flatnonzero(np.diff(names[order], prepend=names[order][:1] ^ 1))
                one, last = order[new], order[np.append(new[1:], len(order)) - 1]
                columns = {"key": keys[one].view(np.int64), "segment": names[one], "strings": count[one], "least": docs[one], "most": docs[last]}
                if mixed is not None:
                    spans = zip(first[one].tolist(), (first[one] + count[one] + length - 1).tolist(), strict=True)
                    columns["bytes"] = [chunk.data[a:b].tobytes() for a, b in spans]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    return run


def _spread(symbols: np.ndarray, preceding: np.ndarray, heads: np.ndarray, out: np.ndarray, step: int) -> None:
    """Append ``preceding`` in order to the buckets of their symbols; ``step`` is the direction."""
    if not len(symbols):
        return
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.append(0, np.flatnonzero(ranked[1:] != ranked[:-1]) + 1)
    sizes = np.diff(np.append(first, len(ranked)))
    heads_of = heads[ranked[first]]
    out[np.repeat(heads_of - step * first, sizes) + step * np.arange(len(ranked))] = preceding[order]
    heads[ranked[first]] = heads_of + step * sizes


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    Buckets are worked off one after another, each in a few rounds: what a bucket
    adds to itself is the next round's input.
    """
    sizes = np.bincount(text, minlength=int(text.max()) + 1)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.full(len(text), -1, dtype=np.int64)
    _spread(text[leftmost[::-1]], leftmost[::-1], ends - 1, order, -1)
    seeds = order.copy()
    for upwards in (True, False):
        heads = starts.copy() if upwards else ends - 1
        step = 1 if upwards else -1
        if not upwards:
            order[smaller[order]] = -1
            order[0], heads[0] = len(text) - 1, -1  # the closing 0, which nothing induces
        for symbol in (range(len(sizes)) if upwards else range(len(sizes) - 1, -1, -1)):
            if not sizes[symbol]:
                continue
            done = starts[symbol] if upwards else ends[symbol] - 1
            while done != heads[symbol]:
                part = order[done : heads[symbol]] if upwards else order[heads[symbol] + 1 : done + 1][::-1]
                done = heads[symbol]
                before = part[part > 0] - 1
                before = before[smaller[before] != upwards]
                _spread(text[before], before, heads, order, step)
            rest = seeds[heads[symbol] : ends[symbol]] if upwards else order[starts[symbol] : heads[symbol] + 1][::-1]
            before = rest[rest > 0] - 1
            before = before[smaller[before] != upwards]
            _spread(text[before], before, heads, order, step)
    return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` symbols, at least.

    ``text`` holds small non-negative integers and ends with a 0 found nowhere else.
    """
    changes = np.flatnonzero(text[:-1] != text[1:])
    changes = np.append(changes, changes[-1:] if len(changes) else 0)
    following = np.repeat(changes, np.diff(np.append(changes[:-1], len(text) - 1), prepend=-1))
    smaller = text[following] < text[np.minimum(following + 1, len(text) - 1)]
    smaller[-1] = True
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    ordered = _induce(text, smaller, leftmost)
    flags = np.zeros(len(text), dtype=bool)
    flags[leftmost] = True
    ordered = ordered[flags[ordered]]
    # Name the substrings between leftmost smaller suffixes by their order.
    until = np.append(leftmost[1:] + 1, len(text))
    values = tx.mix(text.astype(np.uint64) + np.uint64(1))
    hashes = tx.span_hashes(values, leftmost, until)
    place = np.searchsorted(leftmost, ordered)
    names = np.empty(len(leftmost), dtype=np.int64)
    names[place] = np.cumsum(np.diff(hashes[place], prepend=hashes[place][:1]) != 0)
    # Sort their sequences by doubling; each name stands for two symbols or more.
    reach = 1
    while reach <= depth and names.max() + 1 < len(names):
        later = np.zeros(len(names), dtype=np.int64)
        later[:-reach] = names[reach:] + 1
        _, names = np.unique(names * (len(names) + 1) + later, return_inverse=True)
        reach *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def _common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` bytes from each of ``a`` and ``b`` are equal."""
    same = np.ones(len(a), dtype=bool)
    left = np.arange(len(a))
    for k in range(length):
        left = left[data[a[left] + k] == data[b[left] + k]]
        if not len(left):
            break
    same[:] = False
    same[left] = True
    return same


def _owners(length: int):
    """For each segment of a shard, the smallest document that has each of its strings."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.groupby("segment", as_index=False).agg({"bytes": "first", "least": "min", "most": "max"})
        sizes = frame["bytes"].str.len().to_numpy()
        data = np.frombuffer(b"".join(frame["bytes"]), dtype=np.uint8)
        starts = np.cumsum(sizes) - sizes
        order = suffix_order(np.append(data.astype(np.int16) + 1, 0).astype(np.int16), length)
        piece = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.append(np.arange(len(data)) + length <= (starts + sizes)[piece], False)
        order = order[whole[order]]
        # Permuted common prefixes: by position in the text, each with the suffix before it in order.
        before = np.full(len(data), -1)
        before[order[1:]] = order[:-1]
        at = np.flatnonzero(before >= 0)
        same = np.zeros(len(data), dtype=bool)
        same[at] = _common_prefixes(data, at, before[at], length)
        first = np.flatnonzero(~same[order])
        least = np.minimum.reduceat(frame["least"].to_numpy()[piece[order]], first)
        owner = np.empty(len(data), dtype=np.int64)
        owner[order] = np.repeat(least, np.diff(np.append(first, len(order))))
        # Stretches of strings with one owner, within each segment.
        at = np.flatnonzero(whole)
        own, inside = owner[at], piece[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (own[1:] != own[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        count, own, inside = np.diff(np.append(first, len(at))), own[first], inside[first]
        start = at[first] - starts[inside]
        found = pd.DataFrame({"segment": frame["segment"].to_numpy()[inside], "from": start, "until": start + count, "owner": own})
        return found[own < frame["most"].to_numpy()[inside]]

    return run


def _send_strings(counts, first_copies, large, length: int):
    """Each distinct string of a chunk whose key is in the bitmap ``large``, with its smallest and largest document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(batches, first_copies):
            for chunk in tx.chunks(batch.column(1)):
                sums = _sums(chunk)
                row, first, count, keys = _segments(chunk, sums, length)
                wanted = counts.value.shared(keys) & large.value.holds(keys.view(np.int64))
                row, first, count = _single_strings(row[wanted], first[wanted], count[wanted])
                if not len(row):
                    continue
                docs = batch.column(0).to_numpy()[chunk.first_row + row]
                names = _names(sums, first, count, length)
                order = np.lexsort([docs, names])
                new = np.flatnonzero(np.diff(names[order], prepend=names[order][:1] ^ 1))
                one, last = order[new], order[np.append(new[1:], len(order)) - 1]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names[one], docs[one], docs[last])], names=["segment", "least", "most"])

    return run


def _places(counts, first_copies, owned, large, length: int):
    """Where segments flagged in the bitmap ``owned`` stand; those of keys in ``large`` as single strings.

    Copies of a segment that overlap or touch, as in a text that repeats a few words over and over,
    are one row from the ``start`` of the first to the ``last`` one's: together they leave no gap.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_copies(batches, first_copies):
            for chunk in tx.chunks(batch.column(1)):
                sums = _sums(chunk)
                row, first, count, keys = _segments(chunk, sums, length)
                shared = counts.value.shared(keys)
                row, first, count, keys = row[shared], first[shared], count[shared], keys[shared]
                if large is not None:
                    split = large.value.holds(keys.view(np.int64))
                    strings = _single_strings(row[split], first[split], count[split])
                    row, first, count = (np.append(whole[~split], own) for whole, own in zip((row, first, count), strings, strict=True))
                names = _names(sums, first, count, length)
                wanted = owned.value.holds(names)
                row, first, names = row[wanted], first[wanted], names[wanted]
                order = np.lexsort([first, names, row])
                row, first, names = row[order], first[order], names[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1]) | (first[1:] - first[:-1] > length)
                one = np.flatnonzero(new)
                last = first[np.append(one[1:], len(row))[: len(one)] - 1]
                row, first, names = row[one], first[one], names[one]
                whole = pa.array(chunk.first_row + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(whole), batch.column(2).take(whole), *map(pa.array, (names, first - chunk.offsets[row], last - chunk.offsets[row]))],
                    names=["doc_id", "text_hash", "segment", "start", "last"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, rows = batch.slice(at, 500), []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                data, kept, done, runs, removed = (text or "").encode(), [], 0, 0, 0
                end = -1
                for span in sorted(spans or [], key=lambda s: s["a"]):
                    if span["a"] > end:
                        runs += 1
                        kept.append(data[done : span["a"]])
                        end = span["a"]
                    removed += max(0, span["b"] - end)
                    end = done = max(end, span["b"])
                rest = b"".join([*kept, data[done:]])
                rows.append((len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs`` what stays of it (``kept``, as bytes) and what was removed."""
    size = F.octet_length(F.coalesce("text", F.lit("")))
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"), size.cast("long").alias("size"))
    context = docs.sparkSession.sparkContext
    known = docs.where(F.col("doc_id").isNotNull() & (F.col("size") >= length))
    ids = written(known.select("doc_id", "text_hash", "size"), "text-hashes")
    firsts = ids.groupBy("text_hash", "size").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    copies = firsts.where("doc_id < last").select("text_hash", "size", F.col("doc_id").alias("first"))
    # A bitmap tells the tasks which rows are first copies (and by chance a few that aren't, which does no harm).
    row = F.xxhash64("doc_id", "text_hash")
    first_copy = context.broadcast(bitmap_of(firsts, row))

    def keys_of(column: pa.Array) -> Iterator[np.ndarray]:
        texts = column.field(0).filter(pa.array(first_copy.value.holds(column.field(1).to_numpy())))
        return (_segments(chunk, _sums(chunk), length)[3] for chunk in tx.chunks(texts))

    total = ids.agg(F.sum("size")).first()[0] or 0
    counts = context.broadcast(count_hashes(known.select(F.struct("text", row)), keys_of, total))
    known = known.select("doc_id", "text", "text_hash", row)
    schema = "key long, segment long, strings long, least long, most long"
    keys = known.mapInArrow(_send_segments(counts, first_copy, length), schema).groupBy("key").agg(
        F.min("segment").alias("segment"), F.max("segment").alias("other"), F.max("strings").alias("strings"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.sum(F.col("strings") + length - 1).alias("bytes"),
    )
    is_large = (F.col("segment") != F.col("other")) & (F.col("bytes") > KEY_BYTES)
    keys = written(keys.where("least < most").withColumn("large", is_large).drop("bytes"), "string-keys")
    alone = keys.where("segment = other").select("segment", F.lit(0).cast("long").alias("from"), F.col("strings").alias("until"), F.col("least").alias("owner"))
    mixed = context.broadcast(bitmap_of(keys.where("segment != other and not large"), F.col("key")))
    large = None if keys.where("large").isEmpty() else context.broadcast(bitmap_of(keys.where("large"), F.col("key")))
    segments = known.mapInArrow(_send_segments(counts, first_copy, length, mixed, large), schema + ", bytes binary")
    shards = F.pmod(F.xxhash64("key"), F.lit(total // SHARD_BYTES + 1))
    owners = segments.groupBy(shards.alias("shard")).applyInPandas(_owners(length), "segment long, from long, until long, owner long")
    owners = owners.unionByName(alone)
    if large is not None:
        strings = known.mapInArrow(_send_strings(counts, first_copy, large, length), "segment long, least long, most long")
        strings = strings.groupBy("segment").agg(F.min("least").alias("owner"), F.max("most").alias("most")).where("owner < most")
        owners = owners.unionByName(strings.select("segment", F.lit(0).cast("long").alias("from"), F.lit(1).cast("long").alias("until"), "owner"))
    owners = written(owners, "string-owners")
    owned = context.broadcast(bitmap_of(owners, F.col("segment")))
    places = known.mapInArrow(_places(counts, first_copy, owned, large, length), "doc_id long, text_hash long, segment long, start long, last long")
    found = places.join(owners, "segment").where(F.col("owner") < F.col("doc_id")).select(
        "doc_id", "text_hash", F.struct((F.col("start") + F.col("from")).alias("a"), (F.col("last") + F.col("until") + length - 1).alias("b")).alias("span")
    )
    whole = ids.join(copies, ["text_hash", "size"]).where("doc_id > first").select("doc_id", "text_hash", F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b")).alias("span"))
    spans = found.unionByName(whole).groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans"))
    joined = docs.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
