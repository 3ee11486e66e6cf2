"""Ids from cached words equal those of the tokenizer itself."""

import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetlens.llm import packing
from fleetlens.llm.packing import WordTokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_latin_character():
    with open(FILE, encoding="utf-8") as file:
        words = WordTokens(file.read())
    tokenizer = Tokenizer.from_file(FILE)
    signs = [chr(i) for i in range(1, 0x370)]
    texts = [t for c in signs for t in (c, f"a{c}b {c}{c} x{c}1 {c}", f"{c.upper()}n, {c}")]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert [t for t, got, ids in zip(texts, words.ids(texts), expected, strict=True) if got != ids] == []


def test_words_in_use_are_not_encoded_again(monkeypatch):
    """When too many words are known, those of the latest texts stay."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    with open(FILE, encoding="utf-8") as file:
        words = WordTokens(file.read())
    tokenizer, encoded = words.tokenizer, []

    def encode(text, **options):
        encoded.append(text)
        return tokenizer.encode(text, **options)

    words.tokenizer = SimpleNamespace(encode=encode)
    first = words.ids(["some words, and others"])
    assert words.ids(["some words, and others"]) == first and len(encoded) == 1
    words.ids(["some new words"])
    assert encoded[1:] == ["new"]


def test_ids_stay_right_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    with open(FILE, encoding="utf-8") as file:
        words = WordTokens(file.read())
    drawn, stock = random.Random(1), ["it's", "word", "word,", "(a1)", "été", "été.", "x-y", "12", "...", *map(str, range(20))]
    for _ in range(20):
        texts = ["", *(drawn.choice([" ", "\n", " \t"]).join(drawn.choices(stock, k=9)) for _ in range(3)), " "]
        assert words.ids(texts) == [words._whole(t) for t in texts]


def test_words_of_a_batch_are_looked_up_at_once(monkeypatch):
    looked_up, plain = [], WordTokens._plain
    monkeypatch.setattr(WordTokens, "_plain", lambda self, chunk: looked_up.append(chunk.rows) or plain(self, chunk))
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(FILE, encoding="utf-8") as file:
        pack = packing._pack(SimpleNamespace(value=file.read()), 2048, 1, False)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2500), "text": ["a short text"] * 2500})
    assert sum(b.num_rows for b in pack(iter([batch]))) == 2500
    assert looked_up == [2500]
