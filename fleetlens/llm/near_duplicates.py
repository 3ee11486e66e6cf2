"""Link documents whose sets of word shingles have a high Jaccard similarity.

This is an exact grouped prefix join.  Shingles are ordered by how many documents
hold them, rare ones first.  Two sets that are similar enough must share one of
their first few shingles, the prefix.  So:

1. Count all shingles (``hashcounts``) to order them.
2. Collapse documents with equal sets into one, and sets with identical prefixes
   and size into one group.
3. Groups meet on shared prefix shingles; pairs whose sizes or places of the
   shared shingle rule out enough common shingles are dropped.
4. Group pairs are expanded to their sets, which are compared in full.

Large groups of near copies would make pairs in the square of their number.  So
groups first meet only three hubs of each prefix shingle; what these links
connect needn't be compared again, and a second round compares all remaining pairs
between different components.  The components are the same as with all links.

A text of fewer words than a shingle, but not none, is one shingle.  Null and
empty texts have none and link with nothing.  Repeated rows are equal sets.
Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx
from fleetlens.llm.components import connected_components
from fleetlens.llm.hashcounts import Bitmap, HashCounts, bitmap_of, count_hashes, with_seen
from fleetlens.llm.tables import free_name, written

SETS_SCHEMA = "doc_id long, set long, size int, group long, places array<int>, prefix array<long>"


def _shingles(chunk: tx.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row in ascending order, and each row's bounds."""
    words = tx.words(chunk)
    row, start, end = tx.windows(words.first, size)
    hashes = tx.span_hashes(tx.span_hashes(tx.FOLDED[chunk.data], words.starts, words.ends), start, end)
    bounds = np.searchsorted(row, np.arange(chunk.rows + 1))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(chunk.rows + 1))


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1 if size else 0


def _prefixes(counts, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: HashCounts = counts.value
        for batch in batches:
            for chunk in tx.chunks(batch.column(1)):
                hashes, bounds = _shingles(chunk, size)
                # Rare shingles first: the frequency class takes the place of a hash's last bits, at the front.
                ranked = (known.frequency_class(hashes).astype(np.uint64) << np.uint64(58)) | (hashes >> np.uint64(6))
                shared = known.shared(hashes)
                sets, groups, places, prefixes = [], [], [], []
                for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                    order = np.argsort(ranked[a:b])[: _prefix_length(b - a, percent)]
                    own = ranked[a:b][order]
                    sets.append(_digest(hashes[a:b]))
                    groups.append(_digest(np.append(own, np.uint64(b - a))))
                    at = np.flatnonzero(shared[a:b][order])
                    places.append(at.astype(np.int32))
                    prefixes.append(own[at].view(np.int64))
                part = slice(chunk.first_row, chunk.first_row + chunk.rows)
                cuts = pa.array(np.cumsum([0, *map(len, places)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part], pa.array(sets, pa.int64()), pa.array(np.diff(bounds).astype(np.int32)), pa.array(groups, pa.int64()),
                        pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(places))), pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(prefixes))),
                    ],
                    names=["doc_id", "set", "size", "group", "places", "prefix"],
                )

    return run


def _digest(values: np.ndarray) -> int:
    """A 64-bit hash of an array."""
    return int(tx.span_hashes(values, np.array([0]), np.array([len(values)])).view(np.int64)[0])


def _wanted_sets(wanted, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        bits = wanted.value
        for batch in batches:
            for chunk in tx.chunks(batch.column(0)):
                hashes, bounds = _shingles(chunk, size)
                found = []
                names = np.array([_digest(hashes[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())], dtype=np.int64)
                for k in np.flatnonzero(bits.holds(names) & (np.diff(bounds) > 0)).tolist():
                    name = int(names[k])
                    if name not in sent:
                        sent.add(name)
                        found.append((name, hashes[bounds[k] : bounds[k + 1]].view(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found]), pa.array([x for _, x in found], pa.list_(pa.int64()))], names=["set", "shingles"])

    return run


class _Verifier:
    """Tells which pairs of sets are similar enough, by their whole sets.

    The sets are made again from the texts, only for those asked for and not made
    before: a bitmap of fixed size tells the tasks which (and a few more by chance).
    """

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.texts, self.size, self.percent = docs.select("text"), size, percent
        self.sets: DataFrame | None = None
        self.made = np.zeros(1, dtype=np.uint8)

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (``a``, ``b``) that link."""
        pairs = written(pairs, "set-pairs")
        bits = bitmap_of(pairs.select(F.explode(F.array("a", "b")).alias("set")), F.col("set")).packed & ~self.made
        if bits.any():
            wanted = self.texts.sparkSession.sparkContext.broadcast(Bitmap(bits))
            sets = self.texts.mapInArrow(tx.freeing(_wanted_sets(wanted, self.size)), "set long, shingles array<long>").dropDuplicates(["set"])
            sets = written(sets, "shingle-sets")
            self.sets = sets if self.sets is None else self.sets.unionByName(sets)
            self.made = self.made | bits
        if self.sets is None:
            return pairs
        both = pairs.join(self.sets.toDF("a", "x"), "a").join(self.sets.toDF("b", "y"), "b")
        common = F.size(F.array_intersect("x", "y"))
        counted = both.select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("sizes"))
        return counted.where(100 * F.col("common") >= self.percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _possible(percent: int):
    """Whether sides x and y can be similar enough if this is the first shingle they share.

    A similar pair passes at the first one, so it doesn't matter that it may fail at others.
    """
    x, y = F.col("x.size"), F.col("y.size")
    still = F.least(x - F.col("x.place"), y - F.col("y.place"))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * still >= percent * (x + y))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents link if their Jaccard similarity is ``percent`` or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    context = docs.sparkSession.sparkContext

    def hashes_of(texts: pa.Array) -> Iterator[np.ndarray]:
        return (_shingles(chunk, shingle)[0] for chunk in tx.chunks(texts))

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = context.broadcast(count_hashes(docs.select("text"), hashes_of, text_bytes, ranked=True))
    rows = written(docs.mapInArrow(tx.freeing(_prefixes(counts, shingle, percent)), SETS_SCHEMA), "shingle-prefixes")
    sets = rows.where("size > 0").select("set", "group").distinct()
    groups = rows.where("size > 0").dropDuplicates(["group"])
    entries = written(groups.select("group", "size", F.explode(F.arrays_zip("prefix", "places")).alias("e")).select("group", "size", F.col("e.prefix").alias("shingle"), F.col("e.places").alias("place")), "prefix-entries")

    verifier = _Verifier(docs, shingle, percent)

    # Round 1: each group meets three hubs of each of its prefix shingles, and each set a hub of its group.
    # One hub is where the shingle comes first: a text with few rare shingles is the likeliest origin of the others.
    one = F.struct("place", "group", "size")
    hubs = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.array_distinct(F.array(F.min(one), F.max(one), F.min_by(one, F.xxhash64("group")))).alias("hubs"))
    hubs = hubs.where("n > 1").select("shingle", F.inline("hubs"))
    met = entries.alias("x").join(hubs.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & _possible(percent))
    group_pairs = met.select(F.least("x.group", "y.group").alias("x"), F.greatest("x.group", "y.group").alias("y")).distinct()
    hub_sets = sets.groupBy("group").agg(F.min("set").alias("hub"), F.count("*").alias("n"))
    between = group_pairs.join(hub_sets.select(F.col("group").alias("x"), F.col("hub").alias("a")), "x").join(hub_sets.select(F.col("group").alias("y"), F.col("hub").alias("b")), "y").select("a", "b")
    within = sets.join(hub_sets.where("n > 1"), "group").where("set != hub").select(F.col("hub").alias("a"), F.col("set").alias("b"))
    links = written(verifier.similar(between.unionByName(within)), "set-links")
    roots = connected_components(links)

    # Round 2: all other pairs of sets in different components.
    members = sets.join(roots.withColumnRenamed("node", "set"), "set", "left").select("set", "group", F.coalesce("root", "set").alias("root"))
    placed = entries.join(members, "group")
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("shingle")
    placed = written(placed.join(mixed, "shingle"), "open-entries")
    rest = placed.alias("x").join(placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set") < F.col("y.set")) & (F.col("x.root") != F.col("y.root")) & _possible(percent))
    rest = rest.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    links = links.unionByName(verifier.similar(rest))
    roots = connected_components(links)

    named = rows.select("doc_id", "set", "size").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = named.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of near duplicates: that of the smallest ``doc_id``.

    Rows are told apart by id and text, so copies that share an id, or have none, go
    too; a null id comes after all others.  Rows without words all stay.
    """
    key = free_name(docs, "_row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle, percent).where("n_shingles > 0")
    found = found.groupBy(F.col("doc_id").alias(key), "component_id").agg(F.count("*").alias("copies"))
    named = written(found.join(keyed.select(key, F.col("doc_id").alias("id")).distinct(), key), "row-components")
    first = F.min(F.struct(F.col("id").isNull(), "id", key))[key].alias("kept")
    # Most rows are alone and need no mention.
    marked = named.join(named.groupBy("component_id").agg(first), "component_id").where(f"{key} != kept or copies > 1").select(key, (F.col(key) == F.col("kept")).alias("_kept"))
    marked = written(marked, "row-copies")
    # Only rows that may be marked meet the marks; the texts of all others stay where they are.
    seen = free_name(keyed, "_seen")
    keyed = with_seen(keyed, marked, key, seen)
    rest = keyed.where(~F.col(seen)).unionByName(keyed.where(seen).join(marked.select(key), key, "left_anti"))
    if not marked.where("_kept").isEmpty():
        rest = rest.unionByName(keyed.where(seen).join(marked.where("_kept").select(key), key, "left_semi").dropDuplicates([key]))
    return rest.select(*docs.columns)
