"""Near-duplicate groups by MinHash with tensored banding.

Hashing every document once per table is the costly part of banding. Here two small
collections of hash groups are computed, and each of the many tables is keyed by one group
from either collection: ``m`` + ``m`` groups give ``m * m`` tables.

Tables only propose; links are confirmed on full shingle sets, in two steps. First every
document is compared with the smallest one it meets in any table, its hub, and with the others
of that hub. Then only tables that still hold documents of different groups are compared in
full. Documents that merely hang together through others are never brought into one task.
Large groups are split into blocks of bounded size, and only a spanning set of links leaves a
task, never all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import Workspace

SHINGLE_WORDS = 5
# Hashes per group, and the least probability that two texts at the threshold meet in a table.
HASHES, RECALL = 3, 0.999
# Bounds of a block, on average: a task holds the texts of two blocks at once.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_000, 1_000_000
SLICE_ROWS = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def groups_for(percent: int) -> int:
    """Groups per collection for a threshold. Two texts of similarity s meet in some table of m
    groups by m with probability (1 - (1 - s^3)^m)^2, which 8 groups bring to 0.999 at
    s = 0.85 and 11 at 0.8."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be over 0 and at most 100")
    apart = 1 - (percent / 100) ** HASHES
    return next(m for m in itertools.count(1) if (1 - apart**m) ** 2 >= RECALL)


def _multipliers(groups: int) -> np.ndarray:
    """An odd factor for each hash of both collections."""
    return np.random.default_rng(2_024).integers(1, 2**63, 2 * groups * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of the whole text if it has fewer
    words, and none without words. Words are parted by ASCII white space; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        total = _scramble(total + codes[k : len(codes) - width + 1 + k])
    return np.unique(total)


def _signature(found: np.ndarray, odd: np.ndarray) -> tuple[bytes, list[int]]:
    """A digest of the whole set, and the keys of both collections' groups."""
    digest = np.array([found.sum(), np.bitwise_xor.reduce(_scramble(found ^ _MIX)), len(found)], np.uint64).tobytes()
    least = np.full(len(odd), np.uint64(2**64 - 1))
    for at in range(0, len(found), 4_096):
        part = found[at : at + 4_096, None] * odd
        least = np.minimum(least, (part ^ (part >> np.uint64(31))).min(0))
    keys = np.zeros(len(odd) // HASHES, np.uint64)
    for column in least.reshape(-1, HASHES).T:
        keys = _scramble(keys + column)
    return digest, keys.view(np.int64).tolist()


def _signer(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    odd = _multipliers(groups)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = [shingles(t or b"") for t in part["text"].cast(pa.binary()).to_pylist()]
                digests, keys = zip(*(_signature(s, odd) if len(s) else (None, None) for s in sets), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "keys"],
                )

    return sign


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose key another row has too, with ``hub``, the smallest ``doc_id`` of the key."""
    groups = rows.groupBy(*keys).agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return rows.join(groups, list(keys))


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Connected components of ``edges`` (``doc_id``, ``hub``): each ``doc_id`` with ``label``,
    the smallest id it reaches. Labels spread to neighbours and are then replaced by the
    label of their own node, which halves the distance left in every round.

    A document may have as many hubs as it has tables or tasks. First all its hubs are tied to
    the smallest, which connects the same documents with about one edge each."""
    hubs = edges.groupBy("doc_id").agg(F.min("hub").alias("least"), F.collect_set("hub").alias("hubs"))
    ties = F.explode(F.array_append("hubs", F.col("doc_id"))).alias("doc_id")
    edges = hubs.select(ties, F.col("least").alias("hub"))
    both = edges.union(edges.select("hub", "doc_id")).where("doc_id <> hub").distinct()
    both = work.pin(both, "edges")
    labels = work.pin(both.groupBy("doc_id").agg(F.least("doc_id", F.min("hub")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("doc_id").alias("hub"), F.col("label").alias("_l")), "hub")
        step = near.groupBy("doc_id").agg(F.min("_l").alias("_l")).join(labels, "doc_id")
        step = step.select("doc_id", F.col("label").alias("_old"), F.least("label", "_l").alias("_l"))
        jump = labels.select(F.col("doc_id").alias("_l"), F.col("label").alias("_far"))
        step = work.pin(step.join(jump, "_l", "left").select("doc_id", "_old", F.least("_l", "_far").alias("label")), "labels")
        labels = step.select("doc_id", "label")
        if not step.where("label <> _old").take(1):
            return labels


def _forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one it is linked with, directly or through
    others. Overlaps with all later sets are counted through an inverted index."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    owners, starts = owner[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))
    root = np.arange(len(sets))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(len(sets) - 1):
        own = codes[ends[i] : ends[i + 1]]
        lengths = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[at], minlength=len(sets))[i + 1 :]
        linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common)) + i + 1
        if len(linked):
            roots = np.unique(root[np.append(linked, i)])
            root[np.isin(root, roots)] = roots[0]
    return root


def _confirmer(percent: int):
    """Rows sorted by ``task``: the documents of each task are linked on their full sets."""

    def links(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        root = _forest([shingles(t) for _, t in held], percent)
        pairs = [(doc, held[r][0]) for (doc, _), r in zip(held, root.tolist(), strict=True) if held[r][0] != doc]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["doc_id", "hub"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for i, (now, doc) in enumerate(zip(batch["task"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)):
                if now != task and held:
                    yield links(held)
                    held = []
                task = now
                held.append((doc, texts[i].as_py()))
        if held:
            yield links(held)

    return confirm


def _blocks(n: Column, shingle_count: Column) -> Column:
    return F.ceil(F.greatest(n / BLOCK_DOCUMENTS, shingle_count / BLOCK_SHINGLES)).cast("int")


def _hub_tasks(first: DataFrame, sizes: DataFrame) -> DataFrame:
    """``doc_id`` and ``task``: the documents of each hub in blocks, the hub itself in all of them."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = first.join(sizes, "hub").select("doc_id", "hub", block.alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    hubs = sizes.select(F.col("hub").alias("doc_id"), "hub", every)
    return members.union(hubs).distinct().select("doc_id", F.xxhash64("hub", "block").alias("task"))


def _open_tasks(met: DataFrame, first: DataFrame, sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``task`` for tables whose documents are not all in one group yet.

    A table is settled too if all its documents were compared in a single block. Documents of a
    hub's largest group need no comparison among themselves: they meet the others only, so a few
    strays in a very large group cost one more pass over it, not its square."""
    own = first.select("doc_id", "n_shingles", F.col("hub").alias("least")).join(labels, "doc_id", "left")
    rows = met.join(own.withColumn("label", F.coalesce("label", "doc_id")), "doc_id")
    tables = rows.groupBy("table_key", "hub").agg(F.min("least").alias("least"), F.min("label").alias("low"), F.max("label").alias("high"))
    compared = (F.col("least") == F.col("hub")) & (F.coalesce("blocks", F.lit(0)) == 1)
    unsettled = tables.where("low <> high").join(sizes, "hub", "left").where(~compared).select("table_key")
    rows = rows.join(unsettled, "table_key", "left_semi").select("doc_id", "hub", "label", "n_shingles").distinct()

    groups = rows.groupBy("hub", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    hubs = groups.groupBy("hub").agg(F.max(F.struct("n", "s", "label")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    hubs = hubs.select(
        "hub",
        F.col("main.label").alias("main"),
        _blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("strays"),
        _blocks(F.col("main.n"), F.col("main.s")).alias("mains"),
    )
    stray, spread = F.col("label") != F.col("main"), F.xxhash64("doc_id")
    block = F.when(stray, F.pmod(spread, F.col("strays"))).otherwise(F.col("strays") + F.pmod(spread, F.col("mains"))).cast("int")
    partners = F.col("strays") + F.when(stray, F.col("mains")).otherwise(0)
    placed = rows.join(hubs, "hub").select("doc_id", "hub", block.alias("block"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
    return placed.select("doc_id", F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("task"))


def _confirmed(texts: DataFrame, tasks: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Links (``doc_id``, ``hub``) among the documents of each task."""
    # Merged at every size: a plan that suits few candidates would not suit many.
    rows = texts.join(tasks.hint("merge"), "doc_id").repartition("task").sortWithinPartitions("task", "doc_id")
    return work.pin(rows.select("task", "doc_id", "text").mapInArrow(_confirmer(percent), "doc_id long, hub long"), "links")


def near_duplicates(docs: DataFrame, work: Workspace, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (distinct, not null) and ``text``. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``, true
    for that document alone. Texts without words, null ones too, are linked with nothing. An
    empty table gives an empty result."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups_each = groups_for(percent)
    signed = docs.mapInArrow(_signer(groups_each), "doc_id long, n_shingles long, digest binary, keys array<long>")
    signed = work.pin(signed, "signatures")
    # Equal sets are one node from here on, the smallest id of theirs.
    nodes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("n"))
    nodes = work.pin(nodes.select("digest", "n.*"), "nodes")

    # A document can only share a table if it shares a group of each collection.
    groups = nodes.select("doc_id", F.posexplode("keys").alias("place", "key"))
    shared = _shared(groups, "place", "key").select("doc_id", "place", "key")
    sides = shared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("place") < groups_each, F.struct("place", "key"))).alias("a"),
        F.collect_list(F.when(F.col("place") >= groups_each, F.struct("place", "key"))).alias("b"),
    )
    tables = sides.select("doc_id", F.explode("a").alias("a"), "b").select("doc_id", "a", F.explode("b").alias("b"))
    tables = tables.select("doc_id", F.xxhash64("a.place", "a.key", "b.place", "b.key").alias("table_key"))
    met = work.pin(_shared(tables, "table_key").select("doc_id", "table_key", "hub"), "tables")

    first = met.groupBy("doc_id").agg(F.min("hub").alias("hub")).join(nodes.select("doc_id", "n_shingles"), "doc_id")
    first = work.pin(first, "hubs")
    texts = work.pin(docs.join(first.select("doc_id").hint("merge"), "doc_id"), "texts")
    sizes = first.groupBy("hub").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"))
    links = _confirmed(texts, _hub_tasks(first, sizes), percent, work)
    labels = components(links, work)
    more = _confirmed(texts, _open_tasks(met, first, sizes, labels), percent, work)
    found = components(labels.withColumnRenamed("label", "hub").union(more), work)

    grouped = nodes.select("digest", F.col("doc_id").alias("_node")).join(found.withColumnRenamed("doc_id", "_node"), "_node", "left")
    grouped = grouped.select("digest", F.coalesce("label", "_node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
