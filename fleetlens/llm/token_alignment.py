"""Align the tokens of two tokenizers over the same text by their byte offsets.

A byte-level BPE vocabulary and a piece vocabulary with byte fallback cut a text
at different places.  Where a token of both ends at the same byte, the text is
cut into groups; the tokens that end there are linked.

Neither vocabulary has a token that goes on beyond a single space between two
other characters, so a long text is cut at such spaces and worked through in
stretches.  Only what has no such space is taken whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

STRETCH = 100_000
COUNTED_TOGETHER = 4_000_000

#: How the byte-level vocabulary splits a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, links binary"


def _piece_bytes(piece: str) -> bytes:
    byte = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def common_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before each byte at which tokens of both end."""
    a_at = dict(zip(np.cumsum(a_sizes).tolist(), range(1, len(a_sizes) + 1), strict=True))
    # Looked up in order, so what both have comes out sorted.
    found = np.fromiter(map(a_at.get, np.cumsum(b_sizes).tolist(), repeat(0)), np.int64, len(b_sizes))
    common = np.flatnonzero(found)
    return found[common], common + 1


class Aligner:
    """Both tokenizers, with the size of each token and its id as text."""

    def __init__(self, ranks: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        entries = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = Encoding("bytes", pat_str=WORDS, mergeable_ranks=entries, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        missing = [i for i in range(256) if bytes([i]) not in entries]
        if missing:
            raise ValueError(f"the byte-level vocabulary has no entries for the bytes {missing}")
        self.a_sizes = np.zeros(max(entries.values()) + 1, dtype=np.int64)
        self.a_sizes[[*entries.values()]] = [*map(len, entries)]
        self.b_bytes = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        self.written = [b"%d%c" % (i, end) for i in range(max(len(self.a_sizes), len(self.b_sizes))) for end in b",|;"]

    def _aligned(self, text: str) -> tuple[int, int, np.ndarray, bytes] | None:
        """Token counts, linked pairs and groups of a space and ``text``; None if the tokens' bytes differ from that."""
        a, b = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(self.b.encode(text), dtype=np.int64)
        data = b" " + text.encode()
        # With an entry for each byte, ``a`` writes every text back.
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            return None
        a_to, b_to = common_ends(self.a_sizes[a], self.b_sizes[b])
        a_in, b_in = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        # No token is empty, so of the tokens in a group only the last of each side end together.
        links = a[a_to - 1] * len(self.b_bytes) + b[b_to - 1]
        # Each group's tokens of one side, then of the other, each followed by its sign.
        shown, a_end, b_end = np.empty(len(a) + len(b), dtype=np.int64), np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_end[a_to - 1], b_end[b_to - 1] = 1, 2
        shown[np.arange(len(a)) + np.repeat(b_to - b_in, a_in)] = 3 * a + a_end
        shown[np.arange(len(b)) + np.repeat(a_to, b_in)] = 3 * b + b_end
        return len(a), len(b), links, b"".join(map(self.written.__getitem__, shown.tolist()))

    def aligned(self, text: str | None) -> tuple[int, int, np.ndarray, bytes]:
        """Token counts, linked pairs and groups of a whole text; nothing if it has no tokens."""
        nothing, found, start = (0, 0, np.empty(0, dtype=np.int64), b""), [], 0
        while text and start < len(text):
            cut = _SINGLE_SPACE.search(text, start + STRETCH)
            found.append(self._aligned(text[start : cut.start() if cut else len(text)]))
            if found[-1] is None:
                return nothing
            start = cut.end() if cut else len(text)
        if not found:
            return nothing
        n_a, n_b, links, groups = zip(*found, strict=True)
        return sum(n_a), sum(n_b), np.concatenate(links), b"".join(groups)[:-1]


_loaded: dict[int, Aligner] = {}


def _aligner(files) -> Aligner:
    """The worker's tokenizers; one task after another uses them."""
    key = hash(files.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(*files.value)
    return _loaded[key]


def _align(files, with_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for text in part.column("text"):
                    n_a, n_b, links, groups = aligner.aligned(text.as_py())
                    rows.append((n_a, n_b, len(links), len(links), sha256(groups).hexdigest() if groups else "", groups if with_groups else None, links.astype("<i8").tobytes()))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                columns = [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))]
                columns[6] = columns[6].cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in ALIGNED.split(", ")])

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times, pa.int64())], names=["pair", "times"])

    for batch in batches:
        for links in batch.column("links"):
            held.append(np.frombuffer(links.as_buffer(), dtype="<i8"))
            size += len(held[-1])
            if size >= COUNTED_TOGETHER:
                yield counted()
                size = 0
    if held:
        yield counted()


def _rate(counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = counts.value
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), dtype="<i8") for x in batch.column("links")]
            sums = []
            for found in links:
                at = np.searchsorted(pairs, found)
                sums.append((int(best[at].sum()), int(times[at].sum())))
            n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
            kept = batch.drop_columns(["links"])
            columns = [*kept.columns, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "n_best", "count_sum"])

    return run


def aligned_tokens(docs: DataFrame, ranks_file: str, piece_model_file: str, with_groups: bool = True) -> DataFrame:
    """Token groups of each document's ``text``, one row for each row of ``docs``.

    A space is put before each text.  ``groups`` lists the ids of both
    vocabularies, ``a1,a2|b1;a3|b2,b3`` (null without ``with_groups``), and
    ``groups_sha256`` is its hash; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``
    count tokens, groups and links.  ``count_sum`` adds up how often the pair of
    each link is linked in all texts, and ``n_best`` counts links that are the
    most frequent ones of their ``b`` id.  Null and empty texts, and those that
    a vocabulary can't write back byte for byte, have no tokens: zeros and empty
    strings.  Other columns of ``docs`` are left out.

    ``ranks_file`` lists the byte-level vocabulary's entries by rank.
    """
    context = docs.sparkSession.sparkContext
    with open(ranks_file, "rb") as ranks, open(piece_model_file, "rb") as model:
        files = context.broadcast((ranks.read(), model.read()))
    aligned = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(files, with_groups), ALIGNED), "alignments")
    pieces = len(Aligner(*files.value).b_bytes)
    counts = aligned.select("links").mapInArrow(_count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    most = F.max("times").over(Window.partitionBy(F.col("pair") % pieces))
    # Tokens that end together end in the same bytes, so the shorter is the end of the longer: there are
    # no more pairs than bytes in both vocabularies, however large the corpus.
    found = counts.select("pair", "times", (F.col("times") == most).alias("best")).orderBy("pair").toArrow()
    rated = context.broadcast(tuple(c.to_numpy() for c in found.columns))
    return aligned.mapInArrow(_rate(rated), ALIGNED.replace("links binary", "n_best long, count_sum long"))
