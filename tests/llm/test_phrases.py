"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import phrases

SCHEMA = "doc_id long, text string, lang string"


def plain_collocations(rows, support, reported):
    """All phrases of all texts, counted and scored one by one."""
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        n, scored = words[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.fixture()
def low_support(monkeypatch):
    monkeypatch.setattr(phrases, "SUPPORT", 8)


def test_matches_plain_counts(spark, low_support):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "Ünion", "é", "x", "a-b", "#1", "<s>", " "]
    ends = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r", "?", ":"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, ""])) for _ in range(300)]
    rows += [(None, "en"), ("", None), (" .. ,", "fr"), ("one two three four five six seven " * 20, "long"), ("word " * 3000, "same")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA).repartition(7).withColumn("n", F.lit(1)).withColumn("phrase", F.lit("x"))
    got = sorted(map(tuple, phrases.collocations(docs, reported=40).collect()))
    assert got == plain_collocations(rows, 8, 40)
    assert {r[0] for r in got} >= {"en", "de", "und", "", "long"}


def test_many_small_ranges(spark, low_support, monkeypatch):
    for name, size in (("SENT_TOGETHER", 300), ("ADDED_TOGETHER", 500), ("COUNTED_TOGETHER", 50)):
        monkeypatch.setattr(phrases, name, size)
    rng = random.Random(6)
    rows = [(" ".join(rng.choice("abcdeé") for _ in range(30)), rng.choice(["en", "de"])) for _ in range(100)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, reported=40).collect())) == plain_collocations(rows, 8, 40)


def test_a_task_adds_up_its_phrases_before_it_sends_them():
    every = SimpleNamespace(value=SimpleNamespace(holds=lambda hashes: np.ones(len(hashes), dtype=bool)))
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["One two three", "one two"]})
    (sent,) = phrases._count(every, every, 1)(iter([batch] * 50))
    (row,) = sent.to_pylist()
    counts = np.frombuffer(row["counts"], dtype=np.int64).tolist()
    assert dict(zip(row["phrases"].split(b"\n"), counts, strict=True)) == {b"one two": 100, b"two three": 50, b"one two three": 50}


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 3 * 10**9), ("en", "a", 4 * 10**9), ("en", "b", 5 * 10**9)], "lang string, phrase string, f long")
    totals = spark.createDataFrame([("en", 10**13)], "lang string, n long")
    (row,) = phrases.scored(counts, totals, 10).collect()
    assert row.score == 1000 * 3 * 10**9 * 10**13 // (4 * 10**9 * 5 * 10**9)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None)], SCHEMA)).collect() == []
