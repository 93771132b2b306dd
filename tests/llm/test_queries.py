"""Every corpus job over a small folder of made-up tables, held against plain Python. The
documents hold nulls, empty and blank texts, copies, a benchmark passage, one very long text and
columns named like results."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerstar.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STOPS = ["the", "of", "and", "to", "in", "is"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, link string, n_words string"


def _prose(rng, words):
    vocabulary = [f"{a}{b}" for a in ("riv", "hous", "gard", "mount", "lett", "wint") for b in ("er", "es", "en", "ain", "ing", "ly", "ed", "ous")]
    return " ".join(rng.choice(STOPS) if i % 3 == 0 else rng.choice(vocabulary) + rng.choice("abcdefgh") for i in range(words))


def _tables():
    rng = random.Random(11)
    passage = _prose(rng, 14)
    texts = [None, "", " \n ", "One two", "Übung macht den Meister\n" * 3]
    for i in range(60):
        text = _prose(rng, rng.randint(25, 160))
        texts += [text, text + " end"] if i % 12 == 0 else [text]
    texts += [texts[20], texts[20], f"{_prose(rng, 50)}. {passage.title()}! {_prose(rng, 50)}", passage, "short item", _prose(rng, 60_000)]
    texts += [" ".join(rng.choice(("$$$", "###", "BUY!!")) + str(rng.randint(0, 99)) for _ in range(60)) for _ in range(20)]
    docs = [(i, t, ("en", "de", None, "it")[i % 4], ("a", "b", None, "ä")[i * i % 7 % 4], len(t or ""), "x", "x", "x", "x") for i, t in enumerate(texts)]
    items = [(1, passage), (2, "Short, item"), (3, None), (4, ""), (5, passage + " more words")]
    labels = [(i, int("$$$" not in (t or "$$$")), 0) for i, t in enumerate(texts) if i % 4]
    return docs, items, labels


DOCS, ITEMS, LABELS = _tables()
TEXT = {row[0]: row[1] or "" for row in DOCS}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
        ("documents", DOCS, DOCUMENTS),
        ("benchmark", ITEMS, "item_id long, text string"),
        ("labels", LABELS, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/none/{name}.parquet")
    return folder


def _rows(job, spark, tables):
    found = {r["doc_id"]: r for r in job(spark, tables).collect()}
    assert found.keys() == TEXT.keys()
    assert job(spark, f"{tables}/none").count() == 0
    return found


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _library(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_benchmark_overlap(spark, tables):
    windows = collections.defaultdict(set)
    for item, text in ITEMS:
        w = ITEM_WORD.findall(_lower(text or ""))
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at : at + 10])].add(str(item))
    for doc, r in _rows(queries.benchmark_overlap, spark, tables).items():
        w, hit, items = ITEM_WORD.findall(_lower(TEXT[doc])), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    items |= windows[tuple(w[at : at + n])]
                    hit.update(range(at, at + n))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(w), len(hit), len(items), digest, bool(hit))


def test_token_counts(spark, tables):
    library = Tokenizer.from_file(_library("byte_bpe_50k.json"))
    for doc, r in _rows(queries.token_counts_by_document, spark, tables).items():
        n = len(library.encode(TEXT[doc], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(TEXT[doc].encode()), n, n > 1024)


def test_token_files(spark, tables):
    library, start = Tokenizer.from_file(_library("word_bpe_49k.json")), 0
    for doc, r in sorted(_rows(queries.token_files, spark, tables).items()):
        ids = np.array(library.encode(TEXT[doc], add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_piece_round_trip(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_file=_library("piece_bpe_32k.model"))
    for doc, r in _rows(queries.piece_round_trip, spark, tables).items():
        ids = library.encode(TEXT[doc], add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_balanced_shards(spark, tables):
    slots, shards = collections.defaultdict(list), collections.defaultdict(set)
    for doc, r in _rows(queries.balanced_shards, spark, tables).items():
        raw = TEXT[doc].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
        shards[TEXT[doc]].add(r.shard)
    assert set(slots) == set(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(shards[TEXT[20]]) == 1


def test_near_duplicate_groups(spark, tables):
    sets = {}
    for doc, text in TEXT.items():
        w = WORD.findall(_lower(text))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {doc: doc for doc in sets}
    for _ in range(3):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    for doc, r in _rows(queries.near_duplicate_groups, spark, tables).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[doc]), root[doc], root[doc] == doc)


def test_source_mix(spark, tables):
    source = {row[0]: row[3] for row in DOCS}
    sizes, taken = collections.Counter(), collections.Counter()
    for doc, text in TEXT.items():
        sizes[source[doc]] += len(WORD.findall(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1, 5]))
    targets, open_sources, rest = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:  # sources above twice their size stop there, the others share what is left
        share = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    targets |= {s: share * weights[s] for s in open_sources}
    for doc, r in _rows(queries.source_mix_by_document, spark, tables).items():
        assert (r["size"], r.source_size) == (len(WORD.findall(TEXT[doc])), sizes[source[doc]])
        assert r.target == pytest.approx(targets[source[doc]]) and 0 <= r.taken <= 2 * r["size"]
        taken[source[doc]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes)


def test_line_quality_scores(spark, tables):
    rows = _rows(queries.line_quality_scores, spark, tables)
    for doc, r in rows.items():
        assert r.held_out == (zlib.crc32(str(doc).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    quality = {doc: good for doc, good, _ in LABELS if len(TEXT[doc]) > 100}
    assert all(rows[doc].predicted == good for doc, good in quality.items())


def test_rule_verdicts(spark, tables):
    language = {row[0]: row[2] for row in DOCS}
    for doc, r in _rows(queries.rule_verdicts, spark, tables).items():
        w = WORD.findall(TEXT[doc])
        failed = len(w) < 20 or 100 * r.n_repeat_words > 30 * len(w)
        symbols = len(re.findall(r"[#*$%&|<>]", TEXT[doc]))
        assert (r.n_words, r.word_chars, r.n_symbols, r.base_failed) == (len(w), sum(map(len, w)), symbols, failed)
        # Whole texts here are either prose or junk; only the symbols and stop words tell.
        stops = sum(x.lower() in STOPS for x in w) >= 0.02 * len(w) or language[doc] == "it"
        assert r.kept == (not failed and symbols <= 0.25 * len(w) and stops), TEXT[doc][:80]


def test_pipeline(spark, tables):
    library = Tokenizer.from_file(_library("word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, tables).collect()
    left = {r.doc_id for r in rows}
    assert not any("$$$" in TEXT[doc] for doc in left)
    copies = {doc for doc, text in TEXT.items() if text == TEXT[20]}
    assert len(copies) == 3 and len(copies & left) <= 1
    whole = {doc: len(library.encode(t, add_special_tokens=False).ids) + 1 for doc, t in TEXT.items()}
    passage = next(doc for doc, t in TEXT.items() if "!" in t and "$$$" not in t)
    for r in rows:
        assert r.n_tokens == whole[r.doc_id] or (r.doc_id == passage and r.n_tokens < whole[passage])
    ordered = sorted(rows, key=lambda r: r.start)
    assert [r.start for r in ordered] == [sum(x.n_tokens for x in ordered[:i]) for i in range(len(ordered))]
