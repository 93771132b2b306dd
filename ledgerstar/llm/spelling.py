"""Grouping of spelling variants: words that differ by one letter from a far more frequent one.

The vocabulary is cut into groups whose words agree in all letters but a window. Two words with
one edit between them meet in exactly one group: the one whose window holds the edit. A group's
words, sorted, are scanned like a trie: words that share a prefix share the rows of the banded
edit matrix up to there, and a range whose prefix is already more than one edit away is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import Workspace

LETTER = r"[A-Za-z\x{C0}-\x{FF}]"
# Groups with more letters in their windows are cut again, down to windows of one letter.
GROUP_LETTERS = 6_000
# Words compared at once with the lists of their groups.
BLOCK_WORDS = 1_024
GROUP = ["short", "head", "tail"]
FOUND = "word string, n_near long, best string, best_n long"


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the runs of Latin letters in ``text``, A-Z read as a-z, that have
    ``least_letters`` or more and occur ``least_count`` times or more. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least_letters},}}+"), F.lit(0))
    # Counted as written first, so that only distinct runs are lower-cased.
    written = docs.select(F.explode(runs).alias("_run")).groupBy("_run").agg(F.count(F.lit(1)).alias("_n"))
    word = F.translate("_run", ascii_uppercase, ascii_lowercase)
    return written.groupBy(word.alias("word")).agg(F.sum("_n").alias("n")).where(F.col("n") >= least_count)


def _window(short: Column, start: Column, end: Column) -> Column:
    """The two halves of a window, as letters shared before it and after it."""
    half = F.floor((short - start - end) / 2).cast("int")
    return F.array(
        F.struct((start + half).alias("start"), end.alias("end")), F.struct(start.alias("start"), (short - start - half).alias("end"))
    )


def window_groups(words: DataFrame, work: Workspace, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) in the groups where its near words can be.

    ``short`` is the length of the shorter words of a group; the others have a letter more.
    ``head`` and ``tail`` are the letters that all have in common, ``middle`` is the rest. A large
    group is cut in two at the middle of its window until it is small or the window is one letter,
    which few words can share."""

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.select("word", "n", "short", F.explode("_halves").alias("_w")).select("word", "n", "short", "_w.*")
        return rows.withColumns({"head": F.expr("left(word, start)"), "tail": F.expr("right(word, end)")})

    size = F.length("word")
    both = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).where("short > 0")
    groups = work.pin(placed(both.withColumn("_halves", _window(F.col("short"), F.lit(0), F.lit(0)))), "groups")
    open_letters = F.col("short") - F.length("head") - F.length("tail")
    while True:
        large = groups.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
        large = large.where((open_letters > 1) & (F.col("_n") * open_letters > group_letters)).select(*GROUP, F.lit(True).alias("_large"))
        large = work.pin(large, "large")
        if not large.take(1):
            return groups.withColumn("middle", F.expr("substring(word, start + 1, length(word) - start - end)"))
        marked = groups.join(large, GROUP, "left")
        kept = F.array(F.struct("start", "end"))
        halves = F.when(F.col("_large"), _window(F.col("short"), F.col("start"), F.col("end"))).otherwise(kept)
        groups = work.pin(placed(marked.withColumn("_halves", halves)), "groups")


def one_edit_pairs(words: np.ndarray, first: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, word) of all pairs with one edit between them.

    ``words`` are distinct and sorted within their group; ``first`` marks where groups begin.
    The scan goes down all groups letter by letter. It holds, for every range of words with a
    common prefix and every query still near it, the three cells around the diagonal of the edit
    matrix's row for that prefix."""
    n, width = len(words), max(1, words.dtype.itemsize // 4)
    letters = np.zeros((n, width + 3), np.uint32)  # letter j stands in column j + 1
    letters[:, 1 : width + 1] = words.view(np.uint32).reshape(n, width) if words.dtype.itemsize else 0
    sizes = np.char.str_len(words)
    same = letters[1:, 1:] == letters[:-1, 1:]
    common = np.append(-1, np.where(same.all(1), width, same.argmin(1)))
    common[first] = -1
    group_starts = np.flatnonzero(first)
    group_ends = np.append(group_starts[1:], n)

    of = np.searchsorted(group_starts, queries, "right") - 1
    start, end, query = group_starts[of], group_ends[of], queries
    rows = np.tile(np.array([[2], [0], [1]], np.int8), len(queries))
    found = []
    for depth in range(width + 1):
        # A word that ends here comes first in its range.
        cell = sizes[query] - depth + 1
        ends = (sizes[start] == depth) & (cell >= 0) & (cell <= 2)
        ends[ends] = rows[cell[ends], np.flatnonzero(ends)] == 1
        found.append((query[ends], start[ends]))

        borders = np.flatnonzero(common <= depth)
        longer = sizes[borders] > depth
        children, child_ends = borders[longer], np.append(borders[1:], n)[longer]
        low, high = np.searchsorted(children, start), np.searchsorted(children, end)
        count = high - low
        parent = np.repeat(np.arange(len(start)), count)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + low[parent]
        query, start, end = query[parent], children[child], child_ends[child]
        if not len(query):
            break
        letter, old = letters[start, depth + 1], rows[:, parent]
        rows = np.empty((3, len(query)), np.int8)
        rows[0] = np.minimum(old[0] + (letters[query, depth] != letter), old[1] + 1)
        rows[1] = np.minimum(old[1] + (letters[query, depth + 1] != letter), np.minimum(old[2], rows[0]) + 1)
        rows[2] = np.minimum(old[2] + (letters[query, depth + 2] != letter), rows[1] + 1)
        near = rows.min(0) <= 1
        query, start, end, rows = query[near], start[near], end[near], np.minimum(rows[:, near], 2)
    pairs = [np.concatenate(side) for side in zip(*found, strict=True)]
    return pairs[0], pairs[1]


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """Number of near words, and the best of them, for the words of whole groups."""
    words, counts = np.array(rows["word"].to_pylist()), rows["n"].to_numpy()
    middles = np.array(rows["middle"].to_pylist())
    first = _group_starts(rows)
    is_short = np.char.str_len(words) == rows["short"].to_numpy()
    has_tail = pc.greater(pc.binary_length(rows["tail"]), 0).to_numpy()
    queries = np.flatnonzero(is_short)
    blocks = [one_edit_pairs(middles, first, queries[at : at + BLOCK_WORDS]) for at in range(0, len(queries), BLOCK_WORDS)]
    word, other = (np.concatenate(side) for side in zip(*blocks, strict=True)) if blocks else (queries, queries)
    # A letter added behind the window is an edit in a later window.
    longer = ~is_short[other]
    later = longer & has_tail[word]
    later[later] = np.char.startswith(middles[other[later]], middles[word[later]])
    word, other, longer = word[~later], other[~later], longer[~later]
    word, other = np.append(word, other[longer]), np.append(other, word[longer])

    order = np.lexsort((words[other], -counts[other], word)) if len(word) else word
    word, other = word[order], other[order]
    own, at, n_near = np.unique(word, return_index=True, return_counts=True)
    best = other[at]
    columns = [pa.array(words[own].tolist(), pa.string()), pa.array(n_near, pa.int64()), pa.array(words[best].tolist(), pa.string()), pa.array(counts[best], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "best", "best_n"])


def _group_starts(rows: pa.Table) -> np.ndarray:
    """Whether each row begins a group."""
    changed = np.zeros(rows.num_rows, bool)
    changed[:1] = True
    for name in GROUP:
        changed[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
    return changed


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of sorted groups; the last group of a batch waits for the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        last = int(np.flatnonzero(_group_starts(rows))[-1]) if rows.num_rows else 0
        if last:
            yield _near_words(rows.slice(0, last))
        held = rows.slice(last)
    if held:
        yield _near_words(held)


def spelling_variants(words: DataFrame, work: Workspace, ratio: int = 5, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """The likely right form of each word.

    ``words`` has ``word`` (distinct, not null or empty) and ``n``, its count; other columns are
    left out. Two words are near if one inserted, deleted or replaced letter parts them. Returns
    ``word``, ``n``, ``n_near``, ``form``, its most frequent near word (of equal ones the first in
    code point order) if that has ``ratio`` times its count or more, ``form_n``, the count of the
    form, and ``root``, the last word on the way from form to form. An empty table gives an empty
    result."""
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to an end")
    words = work.pin(words.select("word", F.col("n").cast("long").alias("n")), "words")
    groups = window_groups(words, work, group_letters).select("word", "n", *GROUP, "middle")
    found = groups.repartition(*GROUP).sortWithinPartitions(*GROUP, "middle").mapInArrow(_scan, FOUND)
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    chosen = -F.col("best.rank") >= ratio * F.col("n")
    result = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.word")).alias("form"),
        F.when(chosen, -F.col("best.rank")).alias("form_n"),
    )
    result = work.pin(result, "forms")

    roots = work.pin(result.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # every round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        step = work.pin(roots.join(further, "root", "left"), "roots")
        roots = step.select("word", F.coalesce("_further", "root").alias("root"))
        if not step.where("_further is not null").take(1):
            return result.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
