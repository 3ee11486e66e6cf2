"""Token groups against an alignment of each whole text at once."""

import os
import random
from bisect import bisect_right
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm.token_alignment import aligned_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def encoders():
    a, b = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b


def byte_letters():
    """The public table of byte-level vocabularies: which letter stands for which byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def ends(pieces):
    total, found = 0, []
    for p in pieces:
        total += len(p)
        found.append(total)
    return found


def whole_alignment(text, a, b, letters):
    """Ids and byte ends of both tokenizers over the whole text, or nothing if their bytes differ from it."""
    if not text:
        return None
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(b.id_to_piece, b_ids)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    return a_ids, b_ids, ends(a_bytes), ends(b_bytes)


def test_matches_whole_texts(spark, encoders):
    rng = random.Random(3)
    signs = ["a", "The", "ing", "'s", " ", " ", " ", "  ", "\n", "\t", "12", "É", "日本", " ", "　", "é", "😀", "\x1f", "\x85", "<|endoftext|>", "</s>", "<0x41>", "▁", ".", "!!", "᠎", "ß", "\x00"]
    texts = ["".join(rng.choice(signs[: rng.choice([5, 12, len(signs)])]) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", " ", "   ", "Hello world", "Hello world", "x" * 5000, "word " * 50_000, "naïve café " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).withColumn("groups", F.lit(1))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "groups_sha256"]
    got = {r.doc_id: r for r in aligned_tokens(docs, *FILES).select(columns).collect()}
    assert len(got) == len(texts)

    letters, links = byte_letters(), {}
    found = [whole_alignment(t, *encoders, letters) for t in texts]
    assert sum(x is not None for x in found) > 1000
    for doc, x in enumerate(found):
        by_end = dict(zip(x[3], x[1])) if x else {}
        links[doc] = [(i, by_end[e]) for i, e in zip(x[0], x[2]) if e in by_end] if x else []
    counts = Counter(p for pairs in links.values() for p in pairs)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for doc, x in enumerate(found):
        r = got[doc]
        if x is None:
            assert tuple(r) == (doc, 0, 0, 0, 0, 0, 0, "", "")
            continue
        a_ids, b_ids, a_ends, b_ends = x
        groups, a_from, b_from = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            a_to, b_to = bisect_right(a_ends, end), bisect_right(b_ends, end)
            groups.append("|".join(",".join(map(str, ids)) for ids in (a_ids[a_from:a_to], b_ids[b_from:b_to])))
            a_from, b_from = a_to, b_to
        pairs = links[doc]
        assert tuple(r) == (
            doc, len(a_ids), len(b_ids), len(groups), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            ";".join(groups), sha256(";".join(groups).encode()).hexdigest(),
        ), texts[doc]


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
