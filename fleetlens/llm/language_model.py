"""Score texts with a log-bilinear language model over word counts of the corpus.

Words are counted over all training texts.  The most frequent words and the end of
a text are symbols of their own; any other word belongs to one of ``ENDINGS``
symbols by its last two bytes, and within that symbol its probability follows its
count.  The number of words with a symbol grows with the cube root of the corpus
(``vocabulary_size``): some 2,500 for 10^8 training words, 100,000 for 10^13.

Symbols that follow similar endings form classes, about as many as the root of the
number of symbols.  Two log-bilinear models predict a symbol from the one before:
one its class from the symbol before, the other the symbol within its class from the
class before.  In each, the context's vector goes through a matrix and meets the
vector of each candidate, plus its bias.  They are trained by noise-contrastive
estimation on the pair counts of all training texts, which makes a step over the
whole corpus a few matrix products; one more product gives the normalised
log-probabilities that scoring looks up.

Counts of the ``BROADCAST_WORDS`` most frequent words at most are broadcast;
those of rarer ones meet the texts in a join.  A null text is empty and has only
its end.  Repeated rows are counted and scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx
from fleetlens.llm.tables import written

ENDINGS = 64
BROADCAST_WORDS = 1 << 20
COUNTED_TOGETHER = 2_000_000

#: Stands for the end of a text among word hashes.
END = 0

PARTS_SCHEMA = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, counts_log double, model_log double, rare array<long>"
)


def vocabulary_size(total: int) -> int:
    """How many words get a symbol of their own after ``total`` training tokens."""
    return 500 + round(5 * total ** (1 / 3))


def _tokens(chunk: tx.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending symbol of each token, an end after each row's words, and each row's bounds."""
    words = tx.words(chunk)
    hashes = tx.span_hashes(tx.FOLDED[chunk.data], words.starts, words.ends).view(np.int64)
    last = tx.FOLDED[chunk.data[words.ends - 1]] if len(words.ends) else np.empty(0, np.uint64)
    second = np.where(words.ends - words.starts > 1, tx.FOLDED[chunk.data[words.ends - 2]], np.uint64(7)) if len(words.ends) else last
    ending = (tx.mix(last + second * np.uint64(3)) % np.uint64(ENDINGS)).astype(np.int64)
    ends = words.first[1:]
    return np.insert(hashes, ends, END), np.insert(ending, ends, 0), words.first + np.arange(len(words.first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        hashes, endings = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        found, where, counts = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings[where].astype(np.int32)), pa.array(counts)], names=["word", "ending", "n"])

    for batch in batches:
        for chunk in tx.chunks(batch.column(0)):
            hashes, endings, _ = _tokens(chunk)
            held.append((hashes, endings.astype(np.int8)))
            if sum(len(h) for h, _ in held) >= COUNTED_TOGETHER:
                yield counted()
    if held:
        yield counted()


class Symbols:
    """Maps tokens to the model's symbols: 0 the end, then common words, then endings.

    ``classes`` has the class of each symbol and, last, that of a text's start.
    """

    def __init__(self, common: np.ndarray, classes: np.ndarray | None = None):
        self.common = np.sort(common)
        self.size = 1 + len(common) + ENDINGS
        self.classes = np.arange(self.size + 1) if classes is None else np.append(classes, classes.max() + 1)
        self.n_classes = int(self.classes[-1])

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.common, hashes)
        known = np.append(self.common, self.common[-1:] + 1)[at] == hashes if len(self.common) else np.zeros(len(hashes), dtype=bool)
        return np.where(hashes == END, 0, np.where(known, 1 + at, 1 + len(self.common) + endings))


def _contexts(symbols: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[bounds[:-1]] = start
    return before


def _after_endings(known):
    """For each token, the cell of its symbol and the ending before it."""

    def cells(chunk: tx.Chunk) -> np.ndarray:
        hashes, endings, bounds = _tokens(chunk)
        return known.value.of(hashes, endings) * (ENDINGS + 1) + _contexts(endings, bounds, ENDINGS)

    return cells


def _pairs(known):
    """For each token, the cells of (symbol before, class) and, after all of those, (class before, symbol)."""

    def cells(chunk: tx.Chunk) -> np.ndarray:
        model = known.value
        hashes, endings, bounds = _tokens(chunk)
        symbols = model.of(hashes, endings)
        before = _contexts(symbols, bounds, model.size)
        by_class = before * model.n_classes + model.classes[symbols]
        return np.concatenate([by_class, (model.size + 1) * model.n_classes + model.classes[before] * model.size + symbols])

    return cells


def _count_cells(training: DataFrame, cells_of, size: int) -> np.ndarray:
    """How often each of ``size`` cells occurs among those that ``cells_of`` gives for the chunks of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], names=["cell", "n"])

        for batch in batches:
            for chunk in tx.chunks(batch.column(0)):
                held.append(cells_of(chunk))
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield counted()
        if held:
            yield counted()

    found = training.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def symbol_classes(profiles: np.ndarray, wanted: int, rounds: int = 10) -> np.ndarray:
    """A class for each row of counts, at most ``wanted`` of them, by spherical k-means on the roots of the rows' shares.

    The rows with the highest counts are the first centres; each row weighs as its count.
    """
    weight = profiles.sum(axis=1, keepdims=True)
    points = np.sqrt(profiles / np.maximum(weight, 1))
    centres = points[np.argsort(-weight[:, 0], kind="stable")[:wanted]]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points * weight)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return np.unique((points @ centres.T).argmax(axis=1), return_inverse=True)[1]


def within_classes(table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log-probabilities of symbols (columns), normalised anew among the symbols of each class."""
    order = np.argsort(classes, kind="stable")
    first = np.searchsorted(classes[order], np.arange(classes.max() + 1))
    return table - np.log(np.add.reduceat(np.exp(table[:, order]), first, axis=1))[:, classes]


def fit_log_bilinear(pairs: np.ndarray, width: int = 32, noise: int = 10, steps: int = 400, rate: float = 0.03, prior: float = 20.0, seed: int = 1) -> np.ndarray:
    """Natural log-probabilities of each outcome (column) after each context (row).

    ``pairs`` holds how often they follow each other.  The noise is the outcomes'
    own frequency, and its expectation is taken exactly instead of by drawing.
    Each context starts with ``prior`` counts at those frequencies, so rare ones
    stay close to them.
    """
    contexts, size = pairs.shape
    random = np.random.default_rng(seed)
    frequency = (pairs.sum(axis=0) + 1) / (pairs.sum() + size)
    pairs = pairs + prior * frequency
    total = pairs.sum()
    context_share = pairs.sum(axis=1, keepdims=True) / total
    parts = [random.normal(0, 0.1, (contexts, width)), np.eye(width), random.normal(0, 0.1, (size, width)), np.log(frequency)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    shift, share = np.log(noise * frequency), pairs / total
    # Rare contexts would hardly move otherwise: each weighs as the root of its share.
    weight = 1 / np.sqrt(context_share)
    for step in range(1, steps + 1):
        vectors, turn, targets, bias = parts
        predicted = vectors @ turn
        real = 1 / (1 + np.exp(-np.clip(predicted @ targets.T + bias - shift, -40, 40)))
        slope = weight * (share * (1 - real) - noise * context_share * frequency * real)
        slopes = [slope @ targets @ turn.T, vectors.T @ (slope @ targets), slope.T @ predicted, slope.sum(axis=0)]
        for part, moment, own in zip(parts, moments, slopes, strict=True):
            moment[0] += 0.1 * (own - moment[0])
            moment[1] += 0.01 * (own**2 - moment[1])
            part += rate * (1 - step / (steps + 1)) * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-12)
    vectors, turn, targets, bias = parts
    scores = vectors @ turn @ targets.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _score(model):
    """``model``: symbols, log10 tables of classes and of symbols, log10 size of each ending, sorted words and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols_of, class_table, symbol_table, ending_log, known, counts = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for chunk in tx.chunks(batch.column(2)):
                hashes, endings, bounds = _tokens(chunk)
                symbols = symbols_of.of(hashes, endings)
                before, classes = _contexts(symbols, bounds, symbols_of.size), symbols_of.classes
                own = class_table[before, classes[symbols]] + symbol_table[classes[before], symbols]
                words, where = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                found = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
                logs = np.where(found, np.log10(counts[at] + 1.0), 0.0)[where] if len(known) else np.zeros(len(hashes))
                found = found[where]
                by_ending = symbols > len(symbols_of.common)
                own = own + np.where(by_ending, logs - ending_log[endings], 0.0)
                rare = np.flatnonzero(~found)
                cuts = np.searchsorted(rare, bounds).astype(np.int32)
                ids = np.arange(row, row + chunk.rows)
                row += chunk.rows
                part = slice(chunk.first_row, chunk.first_row + chunk.rows)
                columns = [
                    pa.array(ids), batch.column(0)[part], batch.column(1)[part], pa.array(np.diff(bounds)), pa.array(np.add.reduceat(found.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(logs, bounds[:-1])), pa.array(np.add.reduceat(own, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PARTS_SCHEMA.split(", ")])

    return run


def text_log_probabilities(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs``, learning from those where ``held_out`` is false.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    smoothed word frequencies alone.  Words never seen in training count once in
    each vocabulary.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    training = docs.where(~F.col("held_out")).select("text")
    counted = training.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    counts = written(counted, "word-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    words = counts.where(F.col("word") != END)
    common = words.orderBy(F.desc("n"), "word").limit(vocabulary_size(total)).toArrow()
    symbols = Symbols(common.column("word").to_numpy())
    profiles = _count_cells(training, _after_endings(context.broadcast(symbols)), symbols.size * (ENDINGS + 1))
    symbols = Symbols(symbols.common, symbol_classes(profiles.reshape(symbols.size, -1), round(symbols.size**0.5)))
    split = (symbols.size + 1) * symbols.n_classes
    pairs = _count_cells(training, _pairs(context.broadcast(symbols)), split + (symbols.n_classes + 1) * symbols.size)
    class_table = fit_log_bilinear(pairs[:split].reshape(symbols.size + 1, -1))
    symbol_table = within_classes(fit_log_bilinear(pairs[split:].reshape(-1, symbols.size)), symbols.classes[:-1])

    # What the words without a symbol weigh in each ending, with one more for unseen words.
    ending_size = np.ones(ENDINGS)
    for ending, size in words.groupBy("ending").agg(F.sum("n") + F.count("*")).collect():
        ending_size[ending] += size
    np.subtract.at(ending_size, common.column("ending").to_numpy(), common.column("n").to_numpy() + 1)
    # Few words can be as frequent as this; those with a symbol are among them.
    least = min([total / BROADCAST_WORDS, *common.column("n").to_pylist()])
    is_frequent = (F.col("n") >= least) | (F.col("word") == END)
    frequent = counts.where(is_frequent).select("word", "n").toArrow().sort_by("word")
    tables = ((t / np.log(10)).astype(np.float32) for t in (class_table, symbol_table))
    model = symbols, *tables, np.log10(ending_size), frequent.column("word").to_numpy(), frequent.column("n").to_numpy()
    parts = written(docs.mapInArrow(_score(context.broadcast(model)), PARTS_SCHEMA), "text-scores")
    rare = (
        parts.select("row", F.explode("rare").alias("word")).join(counts.where(~is_frequent).select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log"))
    )
    rare_known, rare_log = (F.coalesce(c, F.lit(0)) for c in ("rare_known", "rare_log"))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + rare_known).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts_log") + rare_log - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )
