"""Find phrases whose words stand together more often than chance, for each language.

First all phrases are counted by hash: tasks send them in packed arrays by hash
range, and those that gather a range add them up.  A phrase with a rare word can't
be frequent and isn't sent.  Then only the phrases whose hash is frequent are counted
by their own text, so hashes that meet by chance change nothing.  A task adds up
what it has read before it sends it, again in packed arrays.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.hashcounts import bitmap_of
from fleetlens.llm.tables import written
from fleetlens.llm.text import CASED, mix, span_hashes

SUPPORT = 100
LONGEST = 5
REPORTED = 2_000
#: Hashes that a task gathers before it sends them, and that a task which adds up a range gets at most on average.
SENT_TOGETHER = 1_000_000
ADDED_TOGETHER = 1_000_000
#: Different phrases that a task counts before it sends them.
COUNTED_TOGETHER = 250_000
STRETCH_BYTES = 1 << 19

_END = re.compile(rb"[.,;:!?\n-\r]")
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_INSIDE = ~_ENDS
_INSIDE[[*b" \t"]] = False


class Stretch:
    """Words of some sentences of one language: ``codes`` into ``entries``, and the sentence of each."""

    def __init__(self, text: bytes, language: str):
        data = np.frombuffer(text, dtype=np.uint8)
        inside = _INSIDE[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        self.sentence = np.cumsum(_ENDS[data], dtype=np.int32)[starts]
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]).dictionary_encode()
        self.codes, self.entries = words.indices.to_numpy(), words.dictionary
        _, bounds, data = self.entries.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[: len(self.entries) + 1]
        values = CASED[np.frombuffer(data, dtype=np.uint8)[: bounds[-1]]] if len(self.entries) else np.empty(0, dtype=np.uint64)
        self.hashes = mix(span_hashes(values, bounds[:-1], bounds[1:]) ^ np.uint64(zlib.crc32(language.encode())))

    def phrases(self, usable: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, first words and hashes of all phrases within a sentence whose words are all ``usable`` entries."""
        words, usable = self.hashes[self.codes], usable[self.codes]
        hashes, good = words, usable
        for size in range(2, min(LONGEST, len(words)) + 1):
            hashes = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 :])
            good = good[:-1] & usable[size - 1 :] & (self.sentence[: 1 - size] == self.sentence[size - 1 :])
            first = np.flatnonzero(good)
            yield size, first, hashes[first]


def stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, Stretch]]:
    """Cut the texts of a batch, by language, into stretches that end with a sentence."""
    languages = batch.column("lang")
    for language in pc.unique(languages).to_pylist():
        texts = batch.column("text").filter(pc.equal(languages, language)).cast(pa.large_binary())
        text = b"\n".join(texts.to_pylist()).lower()
        start = 0
        while start < len(text):
            end = _END.search(text, start + STRETCH_BYTES)
            stop = end.end() if end else len(text)
            yield language, Stretch(text[start:stop], language)
            start = stop


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, found in stretches(batch):
            columns = [
                pa.array([language] * len(found.entries), pa.string()),
                found.entries.cast(pa.large_string()).cast(pa.string()),
                pa.array(found.hashes.view(np.int64)),
                pa.array(np.bincount(found.codes, minlength=len(found.entries)), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "hash", "f"])


def _pack(frequent_words, ranges: int):
    """Distinct phrase hashes of many texts with their counts, as arrays by hash range."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        # A count over 255 is sent as several.
        times = -(-counts // 255)
        last = np.cumsum(times) - 1
        hashes, sent = np.repeat(hashes, times), np.full(times.sum(), 255, dtype=np.uint8)
        sent[last] = counts - 255 * (times - 1)
        in_range = ((hashes >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32)
        order = np.argsort(in_range, kind="stable")
        used, first = np.unique(in_range[order], return_index=True)
        parts = [[x.tobytes() for x in np.split(v[order], first[1:])] for v in ((hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32), sent)]
        return pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(p, pa.binary()) for p in parts)], names=["range", "hashes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, found in stretches(batch):
                for _, _, hashes in found.phrases(frequent_words.value.holds(found.hashes)):
                    if len(hashes):
                        held.append(hashes)
                        size += len(hashes)
                if size >= SENT_TOGETHER:
                    yield packed(held)
                    size = 0
        if held:
            yield packed(held)

    return run


def _frequent_hashes(support: int):
    """Hashes of one range with at least ``support`` places."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(frame["hashes"]), dtype=np.uint32)
        counts = np.frombuffer(b"".join(frame["counts"]), dtype=np.uint8)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint32(1)))
        enough = np.add.reduceat(counts[order], first, dtype=np.int64) >= support
        return pd.DataFrame({"hash": hashes[first[enough]].astype(np.int64)})

    return run


def _count(frequent_words, candidates, ranges: int):
    """Candidates of many texts with their counts, for each language and range: phrases on lines, and an array."""

    def packed(language: str, counts: dict[bytes, int]) -> pa.RecordBatch:
        phrases, times = np.array([*counts], dtype=object), np.fromiter(counts.values(), np.int64, len(counts))
        in_range = (np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % ranges).astype(np.int32)
        order = np.argsort(in_range, kind="stable")
        used, first = np.unique(in_range[order], return_index=True)
        phrases, times = (np.split(x[order], first[1:]) for x in (phrases, times))
        columns = [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array([b"\n".join(x) for x in phrases], pa.binary()), pa.array([x.tobytes() for x in times], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "range", "phrases", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict[bytes, int]] = defaultdict(dict)
        for batch in batches:
            for language, found in stretches(batch):
                counts = held[language]
                for size, first, hashes in found.phrases(frequent_words.value.holds(found.hashes)):
                    first = first[candidates.value.holds(hashes & np.uint64(0xFFFFFFFF))]
                    words = [found.entries.take(pa.array(found.codes[first + i])) for i in range(size)]
                    seen = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).value_counts()
                    for phrase, times in zip(seen.field("values").to_pylist(), seen.field("counts").to_pylist(), strict=True):
                        counts[phrase] = counts.get(phrase, 0) + times
                if sum(map(len, held.values())) >= COUNTED_TOGETHER:
                    yield from (packed(*x) for x in held.items() if x[1])
                    held.clear()
        yield from (packed(*x) for x in held.items() if x[1])

    return run


def _frequent_phrases(support: int):
    """Phrases of one language and range with at least ``support`` places."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(frame["counts"]), dtype=np.int64)
        f = pd.Series(counts).groupby(np.array(b"\n".join(frame["phrases"]).split(b"\n"), dtype=object), sort=False).sum()
        f = f[f >= support]
        return pd.DataFrame({"lang": key[0], "phrase": [x.decode() for x in f.index], "f": f.to_numpy()})

    return run


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``LONGEST`` words with at least ``SUPPORT`` places, and the words of each language.

    The first table has ``lang, phrase, f``, the second ``lang, n``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_words, "lang string, word string, hash long, f long")
    words = written(words.groupBy("lang", "word").agg(F.sum("f").alias("f"), F.first("hash").alias("hash")), "phrase-words")
    totals = written(words.groupBy("lang").agg(F.sum("f").alias("n")), "phrase-totals")
    frequent = words.where(F.col("f") >= SUPPORT)
    frequent_words = context.broadcast(bitmap_of(frequent, F.col("hash")))

    # As many ranges as keep each small even if no two phrases are the same.
    ranges = max(1, (LONGEST - 1) * (totals.agg(F.sum("n")).first()[0] or 0) // ADDED_TOGETHER)
    packed = texts.mapInArrow(_pack(frequent_words, ranges), "range int, hashes binary, counts binary")
    hashes = packed.groupBy("range").applyInPandas(_frequent_hashes(SUPPORT), "hash long")
    candidates = context.broadcast(bitmap_of(hashes, F.col("hash")))

    counted = texts.mapInArrow(_count(frequent_words, candidates, ranges), "lang string, range int, phrases binary, counts binary")
    phrases = counted.groupBy("lang", "range").applyInPandas(_frequent_phrases(SUPPORT), "lang string, phrase string, f long")
    return written(phrases.unionByName(frequent.select("lang", F.col("word").alias("phrase"), "f")), "phrases"), totals


def scored(counts: DataFrame, totals: DataFrame, reported: int) -> DataFrame:
    """The best phrases of each language, from its frequent words and phrases and its number of words."""
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", (F.size("words") - F.col("k")).alias("rest"),
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = written(cuts.join(totals, "lang"), "phrase-cuts")
    # A phrase inside a longer one with as many places is also inside one that is longer by a single word.
    inside = cuts.where("l = a and k > 1").select("lang", F.col("left").alias("phrase")).union(cuts.where("r = a and rest > 1").select("lang", F.col("right").alias("phrase")))
    exact = {c: F.col(c).cast("decimal(20,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).join(inside.distinct(), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")).cast("long")
    return best.select("lang", rank.alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score").where(F.col("rank") <= reported)


def collocations(docs: DataFrame, reported: int = REPORTED) -> DataFrame:
    """The phrases of two to five words that stick together most, ranked for each language.

    A phrase is cut after each of its words in turn: with ``a`` places of the
    phrase, ``l`` and ``r`` of its two parts and ``n`` words of the language, a
    cut scores ``1000 * a * n / (l * r)``, rounded down, and the lowest counts.
    A phrase that only stands inside one longer phrase is left out.  Letters A-Z
    are lower-cased; a null ``lang`` is ``und`` and a null text is empty.  Other
    columns don't matter, repeated rows count as often as they occur, and no
    texts give no rows.
    """
    return scored(*frequent_phrases(docs), reported)
