"""Document operators on small made-up rows, compared with plain Python versions. The rows hold
nulls, empty and blank texts, copies, non-ASCII words and runs of white space."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstar.llm import decontamination, near_duplicates, quality_rules, sharding, source_mix, token_counts, token_store
from ledgerstar.llm.storage import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string, size string"


def _texts():
    rng = random.Random(7)
    words = ["the", "And", "über", "élan", "x1", "don't", "a,", "b.", "Ω", "数据", "###", "<|endoftext|>"] + [f"w{i}" for i in range(40)]
    texts = [None, "", "   \n", "one", "One two  three", " lead", "tail ", "a\n\n b", "x\r\ny\tz", " a\u0085b"]
    for n in (3, 9, 12, 60, 200, 400):
        base = [rng.choice(words) for _ in range(n)]
        texts += [" ".join(base), " ".join(base), " ".join(base[:-1] + ["changed"]), "\n".join(base)]
    texts.append(" ".join(["again and"] * 30))
    return texts


TEXTS = _texts()
ROWS = [(i, t, (None, "b", "a", "ä")[i % 4], "kept", "old") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures(docs, empty):
    for row in quality_rules.with_measures(docs).collect():
        text = row.text or ""
        w = WORD.findall(text)
        windows = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        q = row._q
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, text
    assert quality_rules.with_measures(empty).where(quality_rules.passes(quality_rules.RULES)).count() == 0


def test_token_counts_and_cache(spark, docs, empty, scratch):
    path = tokenizer("byte_bpe_50k.json")
    lib = Tokenizer.from_file(path)
    files = []
    for _ in range(2):
        rows = token_counts.count_tokens(docs, path, scratch).collect()
        files.append([sorted(names) for _, _, names in os.walk(scratch)])
        for r in rows:
            text = TEXTS[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(lib.encode(text, add_special_tokens=False).ids)), text
        assert len(rows) == len(ROWS)
    assert files[0] == files[1]  # the second run finds every text in the cache and writes nothing
    (folder,) = os.listdir(scratch)
    assert spark.read.parquet(f"{scratch}/{folder}").count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(empty, path, scratch).count() == 0


def test_first_counts_merge_copies_before_texts_move(docs, scratch, monkeypatch):
    few = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), f"{scratch}/few").orderBy("doc_id").collect()
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", 0)
    many = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), f"{scratch}/many").orderBy("doc_id").collect()
    assert few == many


def test_token_store_round_trip(spark, docs, empty):
    path, store = tokenizer("word_bpe_49k.json"), Workspace(spark, "test").path("store")
    lib = Tokenizer.from_file(path)
    token_store.write_token_store(docs, path, store, end_id=1)
    ids = [lib.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]
    start = 0
    for r in token_store.token_digests(spark, store).orderBy("doc_id").collect():
        want = np.array(ids[r.doc_id], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    found = token_store.read_documents(spark, store, [0, 20, 999])
    assert {k: v.tolist() for k, v in found.items()} == {0: ids[0], 20: ids[20]}
    store = Workspace(spark, "test").path("store")
    token_store.write_token_store(empty, path, store)
    assert token_store.token_digests(spark, store).count() == 0


def test_automaton_finds_every_window():
    rng = random.Random(1)
    for _ in range(1500):
        width, letters = rng.choice([2, 3, 10]), rng.choice(["ab", "abcdef"])
        items = [(i, [rng.choice(letters) for _ in range(rng.choice([0, 1, 2, 5, 14]))]) for i in range(rng.randint(0, 5))]
        doc = [rng.choice(letters + "z") for _ in range(rng.randint(0, 30))] + (rng.choice(items)[1] if items else [])
        hit, found = set(), set()
        for i, words in items:
            n = min(width, len(words))
            for at in range(len(words) - n + 1 if n else 0):
                for p in range(len(doc) - n + 1):
                    if doc[p : p + n] == words[at : at + n]:
                        found.add(i)
                        hit.update(range(p, p + n))
        automaton = decontamination.Automaton.of(((i, " ".join(w).encode()) for i, w in items), width)
        spans, got = automaton.matches([w.encode() for w in doc])
        assert ({p for b, e in spans for p in range(b, e)}, got) == (hit, found)


def test_benchmark_text_is_cut_out(spark, docs, empty):
    passage = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11"
    clean = " ".join(f"c{i}" for i in range(20))
    made = spark.createDataFrame([(1, f"{clean}. ({passage.upper()}) end", 5), (2, passage, 6), (3, None, 7), (4, clean, 8)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(7, passage), (8, passage), (9, None), (10, "short item")], "item_id long, text string")
    work = Workspace(spark, "test")
    for block in (500_000, 5):  # one automaton, and several
        rows = {r.doc_id: r for r in decontamination.find_benchmark_text(made, items, work, block_words=block).collect()}
        assert rows[1].clean_text == f"{clean}. () end" and rows[1].item_ids == ["7", "8"] and rows[1].n_hit == 11
        assert rows[2].clean_text is None and rows[2].n_hit == 11
        assert rows[3].clean_text is None and (rows[3].n_words, rows[3].n_hit) == (0, 0)
        assert rows[4].clean_text == clean
    assert decontamination.find_benchmark_text(docs, items.limit(0), work).where("n_hit > 0").count() == 0
    assert decontamination.find_benchmark_text(empty, items, work).count() == 0


def test_a_task_holds_one_block_of_the_benchmark(spark):
    """Items without an id are found too, and the last pass reads what the one before it wrote."""
    items = spark.createDataFrame([(None if i == 3 else i, " ".join(f"i{i}w{k}" for k in range(12))) for i in range(8)], "item_id long, text string")
    made = spark.createDataFrame([(1, " ".join(f"i{i}w{k}" for i in range(8) for k in range(12)))], "doc_id long, text string")
    found = decontamination.find_benchmark_text(made, items, Workspace(spark, "test"), block_words=20)
    row = found.first()
    assert row.n_hit == 96 and row.item_ids == ["0", "1", "2", "4", "5", "6", "7", None]
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 2


def test_slots_of_ten_billion_documents(spark):
    total, shards = 10_000_000_007, 24
    rows = spark.range(shards).select(sharding.first_rank(F.col("id").cast("int"), total, shards).alias("first")).collect()
    assert [r["first"] for r in rows] == [-(-s * total // shards) for s in range(shards)]


def test_quality_measures_keep_clashing_columns(spark):
    made = spark.createDataFrame([("a b", 1, 2, 3)], "text string, _words int, _q int, _lines int")
    row = quality_rules.with_measures(made).first()
    assert (row["_words"], row["_lines"], row["_q"]["n_words"]) == (1, 3, 2)


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rows = near_duplicates.near_duplicates(docs, Workspace(spark, "test")).collect()
    sets = []
    for t in TEXTS:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(empty, Workspace(spark, "test")).count() == 0


def test_pairs_at_a_lower_threshold_are_found(spark):
    # Pairs of 45 shingles each that share 40 of 50.
    pairs = 3000
    rows = [(2 * i + k, " ".join([f"w{i}x{j}" for j in range(44)] + [f"e{i}x{k}x{j}" for j in range(5)])) for i in range(pairs) for k in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test"), 80)
    assert found.where("not kept").count() >= 0.998 * pairs


@pytest.mark.parametrize("bound", [("BLOCK_DOCUMENTS", 5), ("BLOCK_SHINGLES", 700)])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, bound):
    monkeypatch.setattr(near_duplicates, *bound)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(base[:-1] + [f"end{i}"])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test"))
    assert {r.component_id for r in found.collect()} == {0}


def test_half_similar_chains_stay_apart(spark, monkeypatch):
    # Each made-up text shares about two thirds of its shingles with the next one.
    rows = [(i, " ".join(f"w{j}" for j in range(20 * i, 20 * i + 104))) for i in range(1500)]
    tasks, confirm = [], near_duplicates._confirmed

    def watched(texts, placed, *rest):
        tasks.append(placed.groupBy("task").count().agg(F.max("count")).first()[0] or 0)
        return confirm(texts, placed, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", watched)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test"))
    assert found.where("not kept").count() == 0
    assert len(tasks) == 2 and max(tasks) <= 8


def test_strays_of_a_large_group_meet_all_its_blocks(spark, monkeypatch):
    """Groups that only some blocks connect end up as one, as when all pairs are compared."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    rng, words = random.Random(3), [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(90):
        texts.append(" ".join(words))
        words[rng.randrange(120)] = f"n{len(texts)}"
    sets = [set(near_duplicates.shingles(t.encode()).tolist()) for t in texts]
    root = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    order = list(range(len(sets)))
    rng.shuffle(order)
    low = {r: min(order[i] for i, q in enumerate(root) if q == r) for r in set(root)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string"), Workspace(spark, "test"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {order[i]: low[r] for i, r in enumerate(root)}


def test_shards_are_even_and_keep_groups(spark, empty):
    rows = [(i, i // 4 if i < 80 else (500 if i < 140 else None)) for i in range(241)]
    docs = spark.createDataFrame(rows, "doc_id long, link long").withColumn("shard", F.lit("old"))
    out = sharding.shard_linked(docs, docs.select("doc_id", "link"), 6, Workspace(spark, "test")).collect()
    slots = collections.defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [40, 40, 40, 40, 40, 41]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = collections.defaultdict(set)
    for r in out:
        if r.link is not None and r.link < 500:
            groups[r.link].add(r.shard)
    assert sum(len(g) == 1 for g in groups.values()) >= 15
    none = empty.select("doc_id")
    assert sharding.shard_linked(none, none.withColumn("link", F.lit(1)), 6, Workspace(spark, "test")).count() == 0


def test_quotas_are_sainte_lague(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 230.0, None: 12.0}
    df = spark.createDataFrame(list(targets.items()), "source string, target double")
    won = collections.Counter()
    for _ in range(100):
        best = max(targets, key=lambda k: (targets[k] / (2 * won[k] + 1), k is not None, -ord((k or "z")[0])))
        won[best] += 1
    assert {r.source: r.quota for r in source_mix.block_quotas(df, 100).collect()} == dict(won)


def test_quotas_of_more_sources_than_blocks(spark):
    rng = random.Random(5)
    targets = {f"s{i:02}": rng.choice([1.0, 40.0, 9000.0]) * rng.random() for i in range(60)}
    df = spark.createDataFrame(list(targets.items()), "source string, target double")
    for blocks in (7, 61, 3000):
        quotients = sorted(((-t / (2 * k + 1), s) for s, t in targets.items() for k in range(blocks)))
        won = collections.Counter(s for _, s in quotients[:blocks])
        rows = source_mix.block_quotas(df, blocks, 4).collect()
        found, shards = collections.Counter(), collections.Counter()
        for r in rows:
            found[r.source] += r.quota
            shards[r.shard] += r.quota
        assert found == won and max(shards.values()) - min(shards[k] for k in range(4)) <= 1


def test_small_sources_stay_in_a_large_mix(spark):
    rows = [(i, "large", 50_000_000) for i in range(100)] + [(1000 + i, f"small{i % 3}", 500 * (i % 3) + 7) for i in range(90)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    sums = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 4 and all(r.target > 0 and abs(r.taken - r.target) <= 2 for r in sums)


def test_mix_meets_targets_and_draws_whole_documents(docs, empty):
    sized = docs.withColumn("size", source_mix.word_count(F.col("text")))
    mixed = source_mix.mix_sources(sized)
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(sized).collect()))
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(TEXTS[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)
    copies, cut = collections.Counter(), collections.Counter()
    for r in source_mix.draw(mixed).collect():
        assert r.text == TEXTS[r.doc_id]
        copies[r.doc_id] += 1
    for r in rows:
        missed = r.taken - copies[r.doc_id] * r.size
        assert 2 * abs(missed) <= r.size
        cut[r.source] += missed != 0
    assert max(cut.values()) <= 1  # only where the quota of a source ends
    assert source_mix.mix_sources(empty.withColumn("size", F.lit(1))).count() == 0


