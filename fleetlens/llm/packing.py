"""Pack token ids of whole texts into training sequences with little padding.

Each task tokenises its texts, cuts those longer than a sequence into full
windows plus a rest, and packs the pieces by best-fit decreasing: the longest
piece comes first and goes to the open sequence with the least room that still
holds it, found by a segment tree over the remaining capacities.  A task packs
``GROUP_PIECES`` pieces at a time, so its memory is bounded and no rows are
shuffled; only the last few sequences of a group carry padding.

A null text is empty; every document ends with one end id, so an empty one is a
piece of one token.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import text as tx

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 10_000
#: Pieces that leave a task together: with their ids, some megabytes.
SENT_TOGETHER = 1_000
#: Words with their ids take some 40 bytes each.
CACHED_WORDS = 500_000
#: Text whose words are looked up together.
TOGETHER_BYTES = 4 << 20
#: Bytes of new words that the tokenizer gets at once.
ENCODED_TOGETHER = 10_000

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)

# Latin texts without special tokens, which can be lower-cased and split here just
# as the tokenizer does it; others it takes whole.
_LETTER = "a-zªµºß-öø-ɏ"
# Capitals whose small letters lie elsewhere.
_FAR = "".join(c for c in map(chr, range(0xC0, 0x250)) if not re.fullmatch(f"[{_LETTER}×]", c.lower()))
_BEYOND = f"[^\t\n\r -~¡-¬®-ɏ]|[{_FAR}]|<\\|"
_NUMBER = "0-9²³¹¼-¾"
_PIECES = f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\\s{_LETTER}{_NUMBER}]+"

# A word begins between two bytes that share a bit here: after white space (1), and at an ASCII sign after a
# small letter (2), which is a piece of its own, so that "word," needs no entry beside "word".
_BEFORE = np.where(tx.SPACED, 0, 1).astype(np.uint8)
_BEFORE[97:123] = 2
_AFTER = np.where(tx.SPACED, np.where(tx.ALPHANUMERIC, 1, 3), 0).astype(np.uint8)

# Byte-level vocabularies write each byte as a visible character; the space stays, to part pieces.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_CHARACTERS = "".join(chr(b) if b in _VISIBLE or b == 32 else chr(256 + _HIDDEN.index(b)) for b in range(256))


class PieceTokenizer:
    """The BPE model of ``tokenizer`` for texts whose pieces are already parted by spaces.

    Without the tokenizer's own search for pieces it takes half the time.
    """

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def encode(self, text: str) -> list[int]:
        characters, _ = codecs.charmap_decode(text.encode(), "strict", _CHARACTERS)
        return self.tokenizer.encode_batch_fast([characters], add_special_tokens=False)[0].ids


class WordTokens:
    """Token ids of texts under a word-splitting BPE vocabulary, as little-endian 32-bit bytes.

    The tokenizer splits a text into letters, single digits and other signs and
    encodes each piece by itself.  So only words not seen before are encoded; the
    others' ids are kept in two Arrow arrays.  Beyond ``CACHED_WORDS``, only those
    that the latest texts hold are kept.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(vocabulary)
        self.tokenizer = PieceTokenizer(self.whole)
        # Whether a token ends a piece.
        self.last = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.whole.get_vocab().items() if token.endswith(self.whole.model.end_of_word_suffix)]] = True
        self.words = pa.array([], pa.large_string())
        self.tokens = pa.array([], pa.large_binary())

    def _learn(self, words: pa.Array) -> None:
        # Each piece of a word with a space after it; most words are one piece.
        mixed = pc.invert(pc.utf8_is_alpha(words))
        pieces = pc.binary_join_element_wise(words, *pa.array(["", " "], pa.large_string()))
        pieces = pc.replace_with_mask(pieces, mixed, pc.replace_substring_regex(words.filter(mixed), _PIECES, r"\0 "))
        tokens = [self.tokens]
        for some in tx.chunks(pieces, ENCODED_TOGETHER):
            ids = np.array(self.tokenizer.encode(some.data[:-1].tobytes().decode()), dtype="<u4")
            ends = np.append(0, np.flatnonzero(self.last[ids]) + 1)
            tokens.append(_spans(pa.large_binary(), 4 * ends[np.searchsorted(np.flatnonzero(some.data == 32), some.offsets)], ids))
        self.words, self.tokens = pa.concat_arrays([self.words, words]), pa.concat_arrays(tokens)

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, chunk: tx.Chunk) -> list[bytes]:
        """The ids of each lower-case text of ``chunk``."""
        inside = tx.SPACED[chunk.data]
        first = np.empty(len(chunk.data), dtype=bool)
        np.not_equal(_BEFORE[chunk.data[:-1]] & _AFTER[chunk.data[1:]], 0, out=first[1:])
        begins = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
        first[begins] = inside[begins]
        # Without white space the words lie end to end.
        data = chunk.data[inside]
        found = _spans(pa.large_string(), np.append(np.flatnonzero(first[inside]), len(data)), data).dictionary_encode()
        distinct = found.dictionary
        # Looked up this way round, a hash table holds these few words instead of all known ones.
        again = pc.index_in(self.words, distinct)
        if len(self.words) > CACHED_WORDS:
            kept = again.is_valid()
            self.words, self.tokens, again = self.words.filter(kept), self.tokens.filter(kept), again.filter(kept)
        places = np.full(len(distinct) + 1, -1)
        places[again.fill_null(len(distinct))] = np.arange(len(again))
        new = places[:-1] < 0
        places[:-1][new] = len(again) + np.arange(np.count_nonzero(new))
        self._learn(distinct.filter(pa.array(new)))
        _, ends, data = self.tokens.take(pa.array(places[found.indices])).buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[np.searchsorted(np.flatnonzero(first), chunk.offsets)].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]

    def ids(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        beyond = pc.match_substring_regex(column, _BEYOND)
        plain = chain.from_iterable(map(self._plain, tx.chunks(pc.utf8_lower(pc.if_else(beyond, "", column)), TOGETHER_BYTES)))
        return [self._whole(t) if b else ids for t, b, ids in zip(texts, beyond.to_pylist(), plain, strict=True)]


def _spans(kind: pa.DataType, bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The parts of ``data`` between neighbouring ``bounds``, in bytes."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no piece may exceed ``capacity``.

    Sequences with the same room left are interchangeable, so the leaves of the
    tree are the capacities 0 to ``capacity``, each with a stack of sequences,
    and an inner node tells whether any leaf below it has one.
    """
    leaves = 1 << capacity.bit_length()
    filled = bytearray(2 * leaves)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = leaves + length
        if not filled[node]:
            # Climb to the first right-hand neighbour that holds a sequence, then descend to its tightest leaf.
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if filled[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            chosen = stacks[room].pop()
            while node and not (stacks[room] if node >= leaves else filled[2 * node] or filled[2 * node + 1]):
                filled[node] = 0
                node >>= 1
        else:
            room, chosen = capacity, opened
            opened += 1
        sequence[piece], offset[piece] = chosen, capacity - room
        if room > length:
            stacks[room - length].append(chosen)
            node = leaves + room - length
            while node and not filled[node]:
                filled[node] = 1
                node >>= 1
    return sequence, offset


def _pack(vocabulary, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task: workers live on, and later jobs need the memory.
        tokens = WordTokens(vocabulary.value)
        sequences = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            sequence, offset = best_fit_decreasing(np.array([length for _, _, length, *_ in pieces]), capacity)
            sequence += sequences
            sequences = int(sequence.max()) + 1
            kinds = [pa.int64()] * 7 + [pa.binary()]
            for at in range(0, len(pieces), SENT_TOGETHER):
                own = slice(at, at + SENT_TOGETHER)
                doc, start, length, crc, total, ids = zip(*pieces[own], strict=True)
                columns = [doc, start, length, crc, total, sequence[own], offset[own], ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in PIECES_SCHEMA.split(", ")])
            pieces.clear()

        for batch in batches:
            documents = list(zip(batch.column(0).to_pylist(), tokens.ids([t or "" for t in batch.column(1).to_pylist()]), strict=True))
            for at in range(0, len(documents), 1024):
                for doc, ids in documents[at : at + 1024]:
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        pieces.append((doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
                if len(pieces) >= GROUP_PIECES:
                    yield from packed()
        if pieces:
            yield from packed()

    return run


def packed_pieces(
    docs: DataFrame, vocabulary_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``ids`` holds the piece's ids as little-endian 32-bit integers (null without
    ``with_ids``); a sequence is its pieces' ids ordered by ``offset``, then
    padding.  ``vocabulary_file`` is a tokenizer file that splits texts into
    words before encoding them, with tokens of their own for the ends of words; its
    few megabytes are read once and broadcast.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = chosen.mapInArrow(tx.freeing(_pack(vocabulary, sequence_tokens, end_id, with_ids)), PIECES_SCHEMA)
    return pieces if with_ids else pieces.drop("ids")
