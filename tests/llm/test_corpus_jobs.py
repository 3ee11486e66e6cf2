"""Corpus jobs against plain Python versions of the same rules, over real-looking tables and odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import decontaminate, jobs, language_model, licenses, near_duplicates, packing, quality, repeats, tables, toxicity, warc
from fleetlens.llm.hashcounts import bitmap_of

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return tables.table(spark, folder, "documents").select("doc_id", "text").toPandas().astype(object).where(lambda d: d.notna(), None)


def spaced(text, fold=True):
    text = text or ""
    if fold:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rows(df):
    return Counter(map(tuple, df.collect()))


def made(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_quality_counts(spark, folder, docs):
    expected = Counter()
    for doc_id, text in docs.itertuples(index=False):
        words = spaced(text, fold=False)
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = len({i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed] += 1
    found = jobs.quality_rules(spark, folder)
    assert rows(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
    assert found.where("kept and base_failed").count() == 0


def test_cutoffs_hold_their_promise(spark):
    """Good texts stay, texts full of symbols go, and a stratum with few labels keeps its texts."""
    clean = [" ".join(f"word{(i * 7 + k) % 997}" for k in range(60)) for i in range(400)]
    junk = [re.sub(" ", "*** ", t) for t in clean[:50]]
    docs = made(spark, clean + junk).unionByName(made(spark, junk, 1000).selectExpr("doc_id", "text", "'de' lang", "source", "n_chars"))
    labels = spark.createDataFrame([(i, int(i < 400), 0) for i in range(450)] + [(None, 1, 0), (1, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.quality_verdicts(tables.written(docs, "docs"), labels).where("kept").collect()}
    assert kept == set(range(400)) | set(range(1000, 1050))


def test_binomial_tail():
    from math import comb

    for n, k, p in [(10, 0, 0.1), (50, 3, 0.02), (50, 49, 0.9), (7, 7, 0.5), (300, 2, 0.02), (40, 20, 0.1)]:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.binomial_at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


def contamination(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = alphanumeric(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    expected = Counter()
    for doc_id, text in docs:
        words, hit, found = alphanumeric(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        found = sorted(str(x) for x in found if x is not None)
        expected[doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)] += 1
    return expected


def test_contamination(spark, folder, docs):
    items = [tuple(r) for r in tables.table(spark, folder, "benchmark").select("item_id", "text").collect()]
    found = jobs.benchmark_contamination(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows(found) == contamination(docs.itertuples(index=False), items)


def test_contamination_in_blocks_and_cuts(spark):
    """Several broadcast blocks, items that share windows, and short items give the same; cuts leave the rest as it was."""
    passage = " ".join(f"p{i}" for i in range(20))
    items = [(1, passage), (2, passage), (3, "Short item"), (None, "no id"), (4, None), (5, ""), (10, "é1 " + passage)]
    texts = [f"before, {passage.upper()}! after", "a short  ITEM twice short-item", "no id", "clean words", "", None, passage[:-4]]
    docs = made(spark, texts).selectExpr("*", "5 as items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 5):
        found = decontaminate.benchmark_hits(docs, benchmark, block=block).select("doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), "items").collect()
        expected = contamination(list(enumerate(texts)), items)
        assert Counter((r.doc_id, r.n_words, r.n_hit, len(r["items"])) for r in found) == Counter({k[:4]: v for k, v in expected.items()})
    cut = {r.doc_id: r.text for r in decontaminate.without_passages(docs, benchmark).collect()}
    assert cut[0] == "before, ! after" and cut[1] == "a  twice " and cut[3] == "clean words" and cut[5] is None
    assert {r.doc_id for r in decontaminate.without_contaminated(docs, benchmark).collect()} == {3, 4, 5}


def components(docs, size, percent):
    sets = [(d, {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if (w := spaced(t)) else set()) for d, t in docs]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(set)
    for i, (_, own) in enumerate(sets):
        for s in own:
            holders[s].add(i)
    for i, (_, own) in enumerate(sets):
        for j in set().union(*(holders[s] for s in own)) if own else ():
            common = len(own & sets[j][1])
            if j < i and 100 * common >= percent * (len(own) + len(sets[j][1]) - common):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (d, _) in enumerate(sets):
        if d is not None:
            least[find(i)].append(d)
    return Counter((d, len(own), min(least[find(i)], default=None)) for i, (d, own) in enumerate(sets))


def test_bitmap_holds_its_values(spark):
    values = [0, 1, 7, 8, 32767, 32768, 2**27 - 1, 2**27 + 5, -1, -(2**63), 2**63 - 1]
    seen = bitmap_of(spark.createDataFrame([(v,) for v in values], "v long"), F.col("v"))
    assert seen.holds(np.array(values)).all()
    assert not seen.holds(np.array([2, 6, 9, 32766, 32769, -3])).any()


def test_similar_documents(spark, folder, docs):
    assert rows(jobs.similar_documents(spark, folder)) == components(list(docs.itertuples(index=False)), 4, 85)


def test_similar_documents_in_chains(spark):
    """Copies that drift apart step by step, many near copies of one text, short texts, nulls and repeated rows."""
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for start in range(0, 60, 2):
        texts.append(" ".join(base[start : start + 60]))
    for _ in range(60):
        own = list(base)
        for k in random.choice(120, random.integers(0, 8), replace=False):
            own[k] = f"x{random.integers(10**6)}"
        texts.append(" ".join(own))
    texts += ["one two", "One  two", "one", "", None, "   ", texts[0], texts[3]]
    order = random.permutation(len(texts))
    docs = [(int(i), texts[k]) for i, k in enumerate(order)] + [(None, texts[0]), (5, texts[order[5]])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for size, percent in ((5, 80), (4, 95), (1, 85)):
        assert rows(near_duplicates.near_duplicates(table, size, percent)) == components(docs, size, percent)


def test_toxicity_on_held_out_rows(spark):
    """Insults mark toxic texts here; the words around them are random."""
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdefghij"), 5))
    texts = []
    for i in range(900):
        words = [word() for _ in range(40)]
        if i % 4 == 0:
            words[int(random.integers(40))] = str(random.choice(["muppet", "NUMPTY", "wazzock"]))
        texts.append(" ".join(words))
    docs = made(spark, [*texts, "", None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    right = sum((found[i] >= 0.5) == (i % 4 == 0) for i in range(600, 900))
    assert right >= 295 and found[900] == found[901] < 0.5
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert all(r.toxicity < 0.01 for r in toxicity.with_toxicity(docs, none).collect())


def test_toxicity_follows_the_share_of_labels(spark):
    """A bounded sample with as many toxic as other texts gives scores for the true share, a tenth."""
    random = np.random.default_rng(6)
    word = lambda: "".join(random.choice(list("abcdefghij"), 5))
    toxic = [i % 10 == 0 for i in range(2000)]
    texts = [" ".join([word(), "utterly worthless nincompoops" if random.random() < (0.6 if bad else 0.15) else word(), word()]) for bad in toxic]
    docs, labels = made(spark, texts), spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    for most_rows in (2000, 200):
        model = toxicity.fit_toxicity(docs, labels, most_rows)
        assert toxicity.with_toxicity(docs, model).agg(F.avg("toxicity")).first()[0] == pytest.approx(0.1, abs=0.03)


def test_cleaning_keeps_clashing_columns(spark):
    """Columns named like those that the operators add come back as they were."""
    passage = " ".join(f"item{k}" for k in range(13))
    texts = [passage, "a clean text " * 20, f"{'before ' * 400}{passage} after", None]
    docs = spark.createDataFrame([(i, "own", t, i * 1.5, [i], f"h{i}") for i, t in enumerate(texts)], "doc_id long, items string, text string, toxicity double, n_words array<long>, hit_spans string")
    benchmark = spark.createDataFrame([("b1", passage)], "item_id string, text string")
    kept = {r.doc_id: r for r in docs.collect()}
    assert {r.doc_id: r for r in decontaminate.without_contaminated(docs, benchmark).collect()} == {k: kept[k] for k in (1, 2, 3)}
    cut = {r.doc_id: r for r in decontaminate.without_passages(docs, benchmark).collect()}
    assert "item" not in cut[2].text and cut[1] == kept[1] and [r[3:] for r in cut.values()] == [kept[k][3:] for k in cut]
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.SLOT_BITS), 0.0)
    assert {r.doc_id: r for r in toxicity.without_toxic(docs, model, 0.6).collect()} == kept
    assert toxicity.without_toxic(docs, model, 0.5).columns == docs.columns


def test_packing_round_trip(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.vocabulary_file())
    pieces = packing.packed_pieces(tables.table(spark, folder, "documents"), jobs.vocabulary_file()).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, bytes(p.ids)))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    expected = defaultdict(Counter)
    for doc_id, text in docs.itertuples(index=False):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        for k in range(0, len(ids), 8192):
            expected[doc_id][k // 4, ids[k : k + 8192]] += 1
    assert {d: Counter(t) for d, t in texts.items()} == expected
    assert len(sequences) <= sum(p.length for p in pieces) / 2048 * 1.02 + 2


def test_word_tokens_of_odd_texts():
    with open(jobs.vocabulary_file(), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    texts = ["It's WE'LL 12³ don't", "ΑΣ İx", "<|endoftext|> a", "\x85a\xa0b\x1cc", "ß'd''ll ½ª 'S", "日本 é", "a\x00b"]
    assert tokens.ids(texts) == [tokens._whole(t) for t in texts]


def without_repeats(docs, length):
    owner = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1) if doc_id is not None else ():
            owner[data[i : i + length]] = min(doc_id, owner.get(data[i : i + length], doc_id))
    expected = Counter()
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - length + 1) if doc_id is not None else ():
            if owner[data[i : i + length]] < doc_id:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        expected[doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    return expected


def test_repeated_passages(spark, folder, docs):
    assert rows(jobs.repeated_passages(spark, folder)) == without_repeats(list(docs.itertuples(index=False)), 50)


def test_repeated_passages_of_few_letters(spark):
    """Runs, periods and overlapping matches."""
    random = np.random.default_rng(1)
    texts = ["a" * 70, "ab" * 60, "b" + "a" * 60 + "b", "é" * 40, "", None, "short"] + ["".join(random.choice(list("ab"), 300)) for _ in range(10)]
    texts += [texts[7][20:200] + texts[8][10:90], texts[9] * 2, "a" * 300]
    docs = [(len(texts) - i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for length in (50, 12):
        assert rows(repeats.without_repeats(table, length).drop("kept")) == without_repeats(docs, length)


def test_widely_quoted_passage(spark, monkeypatch):
    """However many documents quote a passage between words of their own, no key brings more than its limit to a shard."""
    limit, owners = 4_000, repeats._owners

    def checked(length):
        def run(frame):
            assert frame["bytes"].str.len().groupby(frame["key"]).sum().max() <= limit
            return owners(length)(frame)

        return run

    monkeypatch.setattr(repeats, "KEY_BYTES", limit, raising=False)
    monkeypatch.setattr(repeats, "_owners", checked)
    random = np.random.default_rng(4)
    own = lambda: "".join(random.choice(list("abcdefghij "), 60))
    passage = own() + own()
    texts = [own() + passage[: 120 - i % 3] + own() for i in range(300)] + [own() * 2, passage[30:100]]
    texts += [texts[5][:150] + own(), texts[-2][10:90]]
    docs = list(enumerate(texts))
    found = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(found.drop("kept")) == without_repeats(docs, 50)


def test_words_repeated_over_and_over_are_few_places():
    """Such a text has as many places as the repeated words have letters, not one for each of its own."""
    every = SimpleNamespace(value=SimpleNamespace(holds=lambda x: np.ones(len(x), dtype=bool), shared=lambda x: np.ones(len(x), dtype=bool)))
    text = "spam and eggs " * 100
    batch = pa.RecordBatch.from_pydict({"doc_id": [7], "text": [text], "text_hash": [1], "row": [1]})
    (places,) = repeats._places(every, every, every, every, 50)([batch])
    spans = sorted(zip(places["start"].to_pylist(), places["last"].to_pylist(), strict=True))
    assert [a for a, _ in spans] == list(range(14))
    assert sorted(b for _, b in spans) == list(range(len(text) - 50 - 13, len(text) - 49))


def test_suffix_order():
    random = np.random.default_rng(2)
    for size, letters in ((1, 2), (2, 1), (50, 1), (400, 2), (3000, 3), (2000, 200)):
        text = np.append(random.integers(1, letters + 1, size), 0).astype(np.int16)
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert repeats.suffix_order(text, len(text)).tolist() == expected


def test_license_blocks_split_a_text_once(spark):
    """Within the function that cuts a block, the text would be split again for each block."""
    assert str(licenses.notice_blocks(F.col("words"))).count("split(") == 1


def test_archives(spark, folder):
    pages = [tuple(r) for r in tables.table(spark, folder, "pages").select("page_id", "html").collect()]
    largest = {}
    for page_id, html in pages:
        largest[html or ""] = max((x for x in (largest.get(html or ""), page_id) if x is not None), default=None)
    expected = Counter()
    for page_id, html in pages:
        data, holder = (html or "").encode(), largest[html or ""]
        revisit = holder != page_id
        expected[page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", holder if revisit else None] += 1
    assert rows(jobs.page_archives(spark, folder)) == expected


def test_salvage(spark):
    """Damage made for this test: a flipped byte, cut ends and bytes between records."""
    records = [(warc._record(i, "http://example.com/ä b\r\n", f"<p>{i}</p>" * 50, None, "2025-01-01T00:00:00Z") + "\r\n\r\n").encode() for i in range(6)]
    ids = lambda data: [f.get("page_id") if p is None else p for _, _, p, f in warc.salvage_archive(data)]
    assert ids(b"".join(records)) == [0, 1, 2, 3, 4, 5]
    broken = records[1][:-30] + b"!" + records[1][-29:]
    data = b"".join([records[0], broken, b"junk", records[2], records[3][:200], records[4], records[5][:-9]])
    assert ids(data) == [0, "wrong payload digest", 2, "incomplete header", 4, "wrong length"]
    assert sum(length for _, length, _, _ in warc.salvage_archive(data)) == len(data)
    packed = [gzip.compress(r) for r in records]
    assert ids(b"".join(packed)) == [0, 1, 2, 3, 4, 5]
    packed[2] = packed[2][:40] + b"\xff\xff\xff\xff" + packed[2][44:]
    found = ids(b"".join(packed))
    assert [x for x in found if isinstance(x, int)] == [0, 1, 3, 4, 5] and "damaged member" in found


def test_damaged_archives_lose_single_records(spark, tmp_path):
    """Four bytes overwritten for this test, a tenth of the way into an archive written here."""
    pages = spark.range(400).selectExpr("id as page_id", "concat('http://example.com/', id) as url", "repeat(concat('<p>', id, ' é</p>'), 30) as html")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "archives"))
    (archive,) = (tmp_path / "archives").glob("part-*")
    data = bytearray(archive.read_bytes())
    assert sorted(f["page_id"] for _, _, _, f in warc.salvage_archive(bytes(data))) == list(range(400))
    data[len(data) // 10 : len(data) // 10 + 4] = b"\xff\x00\xff\x00"
    found = list(warc.salvage_archive(bytes(data)))
    assert len({f["page_id"] for _, _, problem, f in found if problem is None}) >= 398
    assert any(problem for _, _, problem, _ in found)


def test_damaged_member_gives_what_lies_before(spark):
    """One member with many records, overwritten near its end for this test."""
    records = "".join(warc._record(i, "http://example.com", f"<p>{i * 7919}</p>" * 9, None, "2025-01-01T00:00:00Z") + "\r\n\r\n" for i in range(300))
    data = bytearray(gzip.compress(records.encode()))
    data[len(data) * 9 // 10 : len(data) * 9 // 10 + 8] = b"\xff" * 8
    assert len([1 for _, _, problem, _ in warc.salvage_archive(bytes(data)) if problem is None]) > 240


def test_likelihoods(spark, folder, docs):
    found = jobs.text_likelihoods(spark, folder).collect()
    texts = [(d, [*spaced(t), None]) for d, t in docs.itertuples(index=False)]
    held = lambda d: zlib.crc32(("" if d is None else str(d)).encode()) % 7 == 2
    counts = Counter(w for d, t in texts if not held(d) for w in t)
    total = sum(counts.values())
    expected = Counter((d, held(d), len(t), sum(w in counts for w in t), total, round(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 4)) for d, t in texts)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def test_rare_words_are_joined(spark, folder, monkeypatch):
    """A small broadcast limit sends most words through the join, with the same scores."""
    whole = {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in jobs.text_likelihoods(spark, folder).collect()}
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 2000)
    assert whole == {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in jobs.text_likelihoods(spark, folder).collect()}


def test_log_bilinear_probabilities():
    random = np.random.default_rng(0)
    truth = random.dirichlet(np.full(12, 0.3), 13)
    pairs = random.multinomial(20_000, truth.mean(axis=1) / truth.mean(axis=1).sum())[:, None] * truth
    table = language_model.fit_log_bilinear(pairs)
    assert np.exp(table).sum(axis=1) == pytest.approx(1)
    unigram = np.log(pairs.sum(axis=0) / pairs.sum())
    assert (pairs * table).sum() > (pairs * unigram).sum() * 0.9


def test_classes_of_symbols():
    """Probabilities of classes and of symbols within them add up to 1, and symbols of like company share a class."""
    random = np.random.default_rng(1)
    company = np.repeat([[90, 5, 5], [5, 90, 5], [5, 5, 90]], 7, axis=0)
    classes = language_model.symbol_classes(company * random.integers(1, 50, (21, 1)), 5)
    assert all(set(classes[k : k + 7]).isdisjoint(classes[k + 7 :]) for k in (0, 7))
    table = language_model.within_classes(np.log(random.dirichlet(np.ones(21), 4)), classes)
    for k in range(classes.max() + 1):
        assert np.exp(table[:, classes == k]).sum(axis=1) == pytest.approx(1)


def test_vocabulary_grows_with_the_corpus():
    sizes = [language_model.vocabulary_size(10**k) for k in range(14)]
    assert sizes == sorted(set(sizes)) and sizes[-1] > 100_000


def test_license_notices(spark, folder, docs):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = Counter()
    for doc_id, text in docs.itertuples(index=False):
        words = alphanumeric(text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))] += 1
    found = jobs.license_notices(spark, folder)
    assert rows(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found.collect())


def notice_labels(text, containment=licenses.CONTAINMENT):
    """Every notice whose words stand in as many consecutive words as it has."""
    words, found = alphanumeric(text), set()
    for notice in licenses.NOTICES:
        own = alphanumeric(notice.text)
        telling, foreign = set(notice.telling.split()), set(notice.foreign.split())
        for i in range(max(1, len(words) - len(own) + 1)):
            place = set(words[i : i + len(own)])
            if telling <= place and not foreign & place and len(place & set(own)) >= containment * len(set(own)) - 1e-9:
                found.add(notice.label)
    return found


def test_all_license_labels(spark, folder, docs):
    found = rows(jobs.license_notices(spark, folder).select("doc_id", "labels"))
    phrases = {f" {phrase} ": label for phrase, label in licenses.PHRASES.items()}
    expected = Counter()
    for doc_id, text in docs.itertuples(index=False):
        spaced_text = f" {' '.join(alphanumeric(text))} "
        expected[doc_id, ",".join(sorted(notice_labels(text) | {label for phrase, label in phrases.items() if phrase in spaced_text}))] += 1
    assert found == expected


def test_similar_notices(spark):
    """Notices broken over lines, several in one line, full license texts, and similar names."""
    filler = " ".join(f"w{i}" for i in range(45))
    expected = {
        "x\nReleased under an MIT License.": "mit", "This work is licensed under GNU general public license (version 3)": "gpl-3", "the mit": "",
        "cc by nc cc by nc": "cc-by-nc", None: "", "": "",
        f"{filler}\n# This work is licensed under the GNU General\n# Public License, version 3 {filler}": "gpl-3",
        f"Released under the BSD License. Licensed under CC BY-SA 4.0. {filler} Licensed under the Apache License, Version 2.0": "apache-2,bsd,cc-by-sa",
        "Released under the BSD license": "bsd", "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal": "mit",
        "licensed under the GNU Lesser General Public License, version 3": "lgpl-3",
    }
    for shift in range(0, 60, 7):
        expected[" ".join(f"s{i}" for i in range(shift)) + " Use of this source code is governed by a BSD-style license " + filler] = "bsd"
    texts = list(expected)
    found = {r.doc_id: r.labels for r in licenses.license_labels(made(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == list(expected.values())
    assert all(notice_labels(t) | ({"cc-by-nc"} if t and "cc by nc" in t else set()) == set(filter(None, x.split(","))) for t, x in expected.items())


# Credentials and numbers below are made up for the tests.
def fake_secret(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def test_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 50
    docs = tables.table(spark, folder, "documents")
    assert pieces.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()


def test_empty_tables(spark, tmp_path):
    """Every job gives an empty result for empty tables."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "benchmark", "labels", "pages"):
        tables.table(spark, source, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        jobs.quality_rules, jobs.benchmark_contamination, jobs.similar_documents, jobs.toxicity_scores, jobs.packed_sequences, jobs.repeated_passages,
        jobs.page_archives, jobs.text_likelihoods, jobs.leaked_secrets, jobs.license_notices, corpus_pipeline.run,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job
