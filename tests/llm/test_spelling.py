"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from ledgerstar.llm import spelling
from ledgerstar.llm.storage import Workspace

SCHEMA = "word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compare_all(words, ratio=5):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def found_by_spark(spark, words, **options):
    rows = spark.createDataFrame(list(words.items()), SCHEMA)
    found = spelling.spelling_variants(rows, Workspace(spark, "spelling-test"), **options).collect()
    assert len(found) == len(words)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found}


@pytest.mark.parametrize(
    ("alphabet", "length", "group_letters"), [("ab", 8, 6_000), ("ab", 8, 20), ("abcdé", 6, 100), ("a", 30, 10)]
)
def test_all_near_words_are_found(spark, alphabet, length, group_letters):
    rnd = random.Random(length)
    words = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, length))): int(1.5 ** rnd.randint(0, 40)) for _ in range(500)}
    assert found_by_spark(spark, words, group_letters=group_letters) == compare_all(words)


def test_ties_chains_and_long_words(spark):
    long_word = "x" * 3_000
    words = {"banana": 100, "bananas": 20, "bananasy": 4, "panana": 100, "canana": 3, long_word: 50, long_word[:-1]: 5, "alone": 1}
    found = found_by_spark(spark, words)
    assert found == compare_all(words)
    assert found["canana"][2] == "banana" and found["bananasy"][2:] == ("bananas", 20, "banana")


def test_an_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA), Workspace(spark, "spelling-test")).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        found_by_spark(spark, {"a": 1}, ratio=1)


def test_counted_words(spark):
    rows = [(1, "Straße STRASSE straSSe école"), (1, "Straße STRASSE straSSe école"), (2, None), (3, ""), (4, "short " + "Wörter," * 9_000), (5, "Éclair éclair")]
    docs = spark.createDataFrame(rows, "word long, text string")
    counted = {r.word: r.n for r in spelling.count_words(docs, least_letters=6, least_count=2).collect()}
    # Only A-Z are lower-cased, so the two forms of the last text stay apart.
    assert counted == {"straße": 2, "strasse": 4, "wörter": 9_000}
