"""Removal of benchmark passages from training texts.

The test items are normalised to words and built into one generalised suffix automaton.
Training words stream through it: after each word the automaton's state stands for the
longest run of preceding words that also occurs in some item, so a passage shared with a
benchmark is found in one pass, wherever it starts in either text.

An automaton is limited to a fixed number of item words. A larger benchmark is cut into
blocks of items, each of which sees all documents, so memory stays bounded and no item is
left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerstar.llm.storage import Workspace

WINDOW_WORDS = 10
# Item words of one automaton: about 300 MB in each worker at the most.
BLOCK_WORDS = 500_000
SLICE_ROWS = 128

# Bytes that separate words (ASCII other than letters and digits) become spaces, and A-Z
# become a-z. All bytes of non-ASCII characters belong to words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


@dataclass
class Automaton:
    """Generalised suffix automaton over the words of test items.

    ``window`` words count as one occurrence; an item of fewer words is one as a whole."""

    window: int = WINDOW_WORDS
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    follow: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set] = field(default_factory=dict)
    short: dict[int, tuple[int, set]] = field(default_factory=dict)
    pairs: np.ndarray | None = None
    shortest: int = WINDOW_WORDS

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the strings that reach ``target`` from ``state`` or shorter a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.follow[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.follow[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.follow[state]:
            self.follow[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.follow[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    @classmethod
    def of(cls, items: Iterable[tuple[object, bytes]], window: int = WINDOW_WORDS) -> Automaton:
        a = cls(window=window, shortest=window)
        coded = []
        for item, text in items:
            codes = [a.vocabulary.setdefault(w, len(a.vocabulary) + 1) for w in words_of(text)]
            if codes:
                coded.append((item, codes))
                last = 0
                for code in codes:
                    last = a._extend(last, code)
        # Marks are set once all states exist: later items may split earlier states.
        for item, codes in coded:
            for state, matched in a.walk(codes):
                if matched == window:
                    a.items.setdefault(state, set()).add(item)
            if len(codes) < window:
                a.short.setdefault(state, (len(codes), set()))[1].add(item)
                a.shortest = min(a.shortest, len(codes))
        a.pairs = np.unique(np.array([p * (len(a.vocabulary) + 1) + q for _, c in coded for p, q in zip(c, c[1:])], dtype=np.int64))
        return a

    def walk(self, codes: Iterable[int], state: int = 0, matched: int = 0) -> Iterator[tuple[int, int]]:
        """After each word: the state, and the length up to ``window`` of the longest match
        that ends there."""
        follow, link, length, window = self.follow, self.link, self.length, self.window
        for code in codes:
            while state and code not in follow[state]:
                state = link[state]
                matched = length[state]
            target = follow[state].get(code)
            if target is None:
                state = matched = 0
            else:
                state, matched = target, matched + 1
                if matched > window:
                    matched = window
                while length[link[state]] >= matched > 0:
                    state = link[state]
            yield state, matched

    def _runs(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Stretches that can hold an occurrence: every pair of neighbours is one of an item."""
        if self.shortest < 2:
            return [(0, len(codes))]
        found = codes[:-1] * (len(self.vocabulary) + 1) + codes[1:]
        at = np.searchsorted(self.pairs, found)
        hit = self.pairs[np.minimum(at, len(self.pairs) - 1)] == found if len(self.pairs) else np.zeros(len(found), bool)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
        return [(int(b), int(e) + 1) for b, e in edges.reshape(-1, 2) if e - b + 1 >= self.shortest]

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans [begin, end) that occur in items, merged, and those items."""
        get = self.vocabulary.get
        codes = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        spans: list[tuple[int, int]] = []
        found: set = set()

        def add(begin: int, end: int) -> None:
            while spans and spans[-1][1] >= begin:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, end))

        for begin, end in self._runs(codes):
            for at, (state, matched) in enumerate(self.walk(codes[begin:end].tolist()), begin + 1):
                if matched == self.window:
                    add(at - matched, at)
                    found |= self.items[state]
                while self.short and state > 0:
                    n, items = self.short.get(state, (0, None))
                    if items and n <= matched:
                        add(at - n, at)
                        found |= items
                    state = self.link[state]
        return spans, found


def _remove(text: bytes, words: int, spans: list[tuple[int, int]], max_share: float) -> bytes | None:
    """The text without its spans; None when they cover more than ``max_share`` of it."""
    hit = sum(e - b for b, e in spans)
    if not hit:
        return text
    if hit > max_share * words:
        return None
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for begin, end in spans:
        kept.append(text[at : places[begin][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _blocks(items: DataFrame, block_words: int) -> DataFrame:
    """Items with the number of their block. A hash deals them to blocks of about
    ``block_words`` words each."""
    words = F.size(F.split(F.col("text"), "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+"))
    total = items.agg(F.sum(words)).first()[0] or 0
    return items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, -(-total // block_words)))))


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, work: Workspace, window: int = WINDOW_WORDS, max_share: float = 0.5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """What each document shares with the test items (``item_id``, ``text``).

    Returns the rows of ``docs`` (``doc_id``, ``text`` and any others) with ``n_words``,
    ``n_hit`` (words inside any occurrence of ``window`` consecutive item words, or of a
    shorter item as a whole), ``item_ids``, and ``clean_text``, the text without those
    words, which is null when they make up more than ``max_share`` of it. Null texts have no
    words and stay null; without items nothing is hit. Items without an id count as one item,
    whose id is null. Columns named like a result column are replaced.

    The items are dealt to blocks, and all documents pass each block's automaton in turn. Every
    pass is written before the next begins, so a task holds one automaton at a time."""
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    blocked = _blocks(items, block_words)
    numbers = [r[0] for r in blocked.select("_block").distinct().orderBy("_block").collect()]
    current = docs.drop(*RESULT_COLUMNS).withColumns(
        {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long")}
        | {c: F.array().cast(f"array<{kind}>") for c, kind in (("item_ids", "string"), ("_spans", "bigint"))}
    )
    for place, number in enumerate(numbers or [None]):
        if place:
            current = work.pin(current, "pass")
        rows = [] if number is None else blocked.where(F.col("_block") == number).select("item_id", "text").collect()
        automaton = spark.sparkContext.broadcast(Automaton.of(((i, t.encode()) for i, t in rows), window))
        current = current.mapInArrow(_matcher(automaton), current.schema)
    schema = StructType([f for f in current.schema.fields if f.name != "_spans"] + [StructField("clean_text", StringType())])
    return current.mapInArrow(_cutter(max_share), schema)


RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "_spans", "clean_text")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _replaced(part: pa.RecordBatch, values: dict[str, list]) -> pa.RecordBatch:
    columns = {c: part[c] for c in part.schema.names} | {c: pa.array(v, part.schema.field(c).type) for c, v in values.items()}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _matcher(automaton):
    """One pass of all documents through one automaton; spans and items add up over passes."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            counts, hits, ids, marks = [], [], [], []
            raw = part["text"].cast(pa.binary()).to_pylist()
            for text, known, seen in zip(raw, part["item_ids"].to_pylist(), part["_spans"].to_pylist(), strict=True):
                words = words_of(text or b"")
                spans, found = automaton.value.matches(words)
                spans = _merged(spans, seen)
                counts.append(len(words))
                hits.append(sum(e - b for b, e in spans))
                ids.append(sorted({*known, *found}, key=lambda i: (i is None, i or "")))
                marks.append([x for span in spans for x in span])
            yield _replaced(part, {"n_words": counts, "n_hit": hits, "item_ids": ids, "_spans": marks})

    return match


def _cutter(max_share: float):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts = part["text"].cast(pa.binary()).to_pylist()
            for i, spans in enumerate(part["_spans"].to_pylist()):
                if spans:
                    pairs = list(zip(spans[::2], spans[1::2], strict=True))
                    texts[i] = _remove(texts[i], part["n_words"][i].as_py(), pairs, max_share)
            kept = [c for c in part.schema.names if c != "_spans"]
            clean = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), clean], names=[*kept, "clean_text"])

    return cut


def _merged(spans: list[tuple[int, int]], flat: list[int]) -> list[tuple[int, int]]:
    if not flat:
        return spans
    out: list[tuple[int, int]] = []
    for begin, end in sorted([*spans, *zip(flat[::2], flat[1::2], strict=True)]):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out
